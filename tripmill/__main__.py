"""CLI entry point: run ``python -m tripmill --help``, or pass this file to ``spark-submit``."""

import sys

from tripmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
