"""Work order reports: order statistics and groups of lines linked by shared orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    zeroifnull,
)

from taktline.functions.clock import seconds_between
from taktline.functions.columns import alias_columns
from taktline.operators.components import connected_components
from taktline.operators.lookup import Lookup
from taktline.plans.correlation import Dates, asof_first_scan
from taktline.plans.cycles import is_finished, read_cycles
from taktline.workspace import materialize


def work_order_statistics(
    spark: SparkSession, data_dir: str, dates: Dates = None
) -> DataFrame:
    """Summarize each work order: its units, the lines and operators involved, and its duration.

    ``lead_seconds`` is elapsed time and ``machine_seconds`` is summed over all lines, so either can
    exceed the other.
    """
    first_request = F.min("first_request")
    last_close = F.max("last_close")
    return (
        read_cycles(spark, data_dir, dates)
        .where(col("order_id") != "")
        .groupBy("order_id", "line_id", "operator_code", "product_code")
        .agg(
            *alias_columns(
                cycles=count("*"),
                finished=count_if(is_finished()),
                first_request=F.min("timestamp_conveyor"),
                last_close=F.max("closed_at"),
                seconds=F.sum("total_seconds"),
            )
        )
        .groupBy("order_id")
        .agg(
            *alias_columns(
                cycles=F.sum("cycles"),
                finished_cycles=F.sum("finished"),
                line_count=count_distinct("line_id"),
                operator_count=count_distinct("operator_code"),
                product_count=count_distinct("product_code"),
                first_request=first_request,
                last_close=last_close,
                lead_seconds=seconds_between(first_request, last_close),
                machine_seconds=F.sum("seconds"),
            )
        )
    )


def group_linked_lines(scans: DataFrame) -> DataFrame:
    """Assign each line to its connected component in the graph of shared work orders.

    Each order links its lines only to its lowest line id. This yields the same components as
    linking all pairs, but needs just one edge per line.
    """
    work_order = nullif("work_order", lit("")).alias("work_order")
    line_orders = materialize(scans.select("line_id", work_order).distinct())
    min_line_ids = (
        line_orders.dropna().groupBy("work_order").agg(F.min("line_id").alias("hub"))
    )
    hubs = Lookup(min_line_ids, ["work_order"])
    edges = hubs.join(line_orders).select("line_id", "hub")
    components = connected_components(edges).toDF("line_id", "root")
    order_counts = hubs.table.groupBy(col("hub").alias("line_id")).agg(
        count("*").alias("orders")
    )
    lines = materialize(
        line_orders.select("line_id")
        .distinct()
        .join(components, "line_id", "left")
        .join(order_counts, "line_id", "left")
        .withColumn("group_line_id", coalesce("root", "line_id"))
    )
    group_totals = lines.groupBy("group_line_id").agg(
        *alias_columns(group_lines=count("*"), group_orders=zeroifnull(F.sum("orders")))
    )
    with_totals = Lookup(group_totals, ["group_line_id"]).join(lines)
    return with_totals.select("line_id", *group_totals.columns)


def linked_line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of lines connected, directly or transitively, by shared work orders.

    A fault in an order may have affected any line in its group, but none outside it.
    """
    return group_linked_lines(asof_first_scan(spark, data_dir))
