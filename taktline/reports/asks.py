"""Load the requested periods and the required cycles for operator and product reports."""

from __future__ import annotations

import datetime as dt
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from taktline.functions.clock import date_literal
from taktline.plans.correlation import CycleFilter
from taktline.plans.cycles import read_cycles
from taktline.sources.files import REPORT_PERIODS


def read_cycles_and_periods(
    spark: SparkSession,
    data_dir: str,
    subject: Literal["operator", "product"],
    code: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the cycles and the report periods, with each period's code in ``<subject>_code``.

    If ``code`` is given, a single period runs from ``start`` to ``end`` (default: ``start``), and
    only its cycles are correlated. Otherwise, periods are read from the ``report_periods`` table.
    """
    if code is None and start is None and end is None:
        subject_rows = REPORT_PERIODS.read(spark, data_dir).where(
            col("subject_type") == subject
        )
        periods = subject_rows.withColumnRenamed("subject_code", f"{subject}_code")
        return read_cycles(spark, data_dir), periods
    if code is None or start is None:
        raise ValueError(f"a single report needs both the {subject} and the start date")
    period = (start, end or start)
    period_df = spark.range(1).select(lit(code), *map(date_literal, period))
    cycles = read_cycles(spark, data_dir, CycleFilter([period], **{subject: code}))
    return cycles, period_df.toDF(f"{subject}_code", "start_date", "end_date")
