"""Shared corpus for the operator tests."""

import pyarrow as pa
import pytest
