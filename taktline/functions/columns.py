"""Shared helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnull, lit, xxhash64

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def any_of(predicates: Sequence[Column]) -> Column:
    """Combine predicates with OR, using a balanced tree to limit expression depth."""
    if len(predicates) < 2:
        return predicates[0] if predicates else lit(False)
    return any_of(predicates[: len(predicates) // 2]) | any_of(
        predicates[len(predicates) // 2 :]
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns that is sensitive to null positions."""
    return xxhash64(*columns, *map(isnull, columns))


def all_not_null(*columns: str) -> Column:
    """Check whether all of the columns are non-null."""
    return expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
