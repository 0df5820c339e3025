"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, when

ColumnOrName = Column | str


def to_column(column: ColumnOrName) -> Column:
    """The column itself, or the column of that name."""
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """The conditions joined by OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """The conditions joined by AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def matches_any_combination(
    columns: Sequence[str], combinations: Iterable[Sequence]
) -> Column:
    """Whether ``columns`` hold one of the ``combinations`` of values; ``None`` matches null.

    A short combination only speaks of the leading columns. The condition is made of plain
    comparisons, so that it prunes partitions and row groups.
    """
    endings = defaultdict(list)
    for *leading, last in combinations:
        endings[tuple(leading)].append(last)

    def is_in(name: str, values: Sequence) -> Column:
        # Dates go as text, because PySpark can't make literals of those before the year 1000.
        literals = [
            str(v) if isinstance(v, date) else v for v in values if v is not None
        ]
        listed = col(name).isin(literals)
        return listed | col(name).isNull() if None in values else listed

    return any_of(
        all_of(is_in(name, [value]) for name, value in zip(columns, leading))
        & is_in(columns[len(leading)], values)
        for leading, values in endings.items()
    )


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """The names of the true conditions, sorted and separated by commas; empty if none is true."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )
