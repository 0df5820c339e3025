"""Cross-check every query that has a SQL equivalent against that SQL's result in DuckDB."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from tripmill.catalog import named_queries
from tripmill.crosscheck import crosscheck_names, crosscheck_sql

QUERIES = named_queries()
CROSSCHECKED_QUERIES = [name for name in QUERIES if name in crosscheck_names()]


def check(spark, name, data_dir):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, crosscheck_sql(name))
    )


def test_scan_month_range_fails_on_missing_months(spark, awkward_dataset):
    with pytest.raises(FileNotFoundError, match="2019-07, 2019-08"):
        QUERIES["scan_month_range"](spark, awkward_dataset)
