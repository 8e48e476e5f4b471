"""Range join between possibly overlapping date periods and daily aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence, year

from taktline.workspace import materialize_with_metrics

PERIOD_COLUMNS = ["start_date", "end_date"]

_MONTH_COLUMN = "_month"


def select_valid_periods(periods: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return distinct periods with non-null keys and dates where ``start_date <= end_date``."""
    non_null_periods = periods.select(*keys, *PERIOD_COLUMNS).dropna()
    return non_null_periods.where(col("start_date") <= col("end_date")).distinct()


def join_periods(
    periods: DataFrame,
    daily_rows: DataFrame,
    keys: Sequence[str],
    date_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join each valid period to the daily rows with matching keys in its inclusive date range.

    Periods are exploded into calendar months, which makes this an equi-join even without keys.
    The months are clamped to the range of ``daily_rows``, so an open-ended period adds no extra
    cost. A left join emits a null-padded row for every unmatched month, so aggregate the result.
    """
    month = _month_number(date_column)
    daily_rows, month_bounds = materialize_with_metrics(
        daily_rows, first=F.min(month), last=F.max(month)
    )
    first_month = greatest(_month_number("start_date"), lit(month_bounds["first"]))
    last_month = least(_month_number("end_date"), lit(month_bounds["last"] or 0))
    exploded_month = explode(sequence(first_month, greatest(first_month, last_month)))
    key_aliases = {key: f"_day_{key}" for key in keys}
    join_conditions = [
        *(col(key) == col(alias) for key, alias in key_aliases.items()),
        col(_MONTH_COLUMN) == month,
        col(date_column).between(col("start_date"), col("end_date")),
    ]
    return (
        periods.withColumn(_MONTH_COLUMN, exploded_month)
        .join(daily_rows.withColumnsRenamed(key_aliases), join_conditions, how)
        .drop(_MONTH_COLUMN, *key_aliases.values())
    )


def _month_number(date_column: str) -> Column:
    return 12 * year(date_column) + F.month(date_column)
