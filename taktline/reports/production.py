"""Production reports: period totals and the impact of rule changes on the counts."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    from_json,
    inline,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)

from taktline import defaults
from taktline.functions.clock import MINUTE, plus_seconds, seconds_between
from taktline.functions.columns import alias_columns
from taktline.functions.status import has_milestone
from taktline.plans.correlation import CycleFilter, build_facts, windows_with_scans
from taktline.plans.cycles import is_finished, is_overlong, read_cycles
from taktline.rules import DEFAULT_RULES, Rules
from taktline.sources.logs import PlantEvents

# Grouping columns for each aggregation level of the production report.
GROUPING_LEVELS = {
    "detail": ("line_id", "operator_code", "product_code"),
    "line": ("line_id",),
    "operator": ("operator_code",),
    "product": ("product_code",),
    "plant": (),
}

RULE_SETS = {
    "current": DEFAULT_RULES,
    "proposed": Rules(
        30 * MINUTE, 15 * MINUTE, completed_words=(59, 63, 123, 127), audit_bits=(32,)
    ),
}

_RULE_SET_SCHEMA = """rule_set: string, open_window_seconds: bigint, overlong_seconds: bigint,
    completed_words: array<bigint>, audit_mask: bigint"""


def production_report(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = defaults.START_DAY,
    end: dt.date | None = None,
    operator: str | None = None,
    product: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate the cycles in a date range by line, operator and product, and plant-wide.

    ``end`` defaults to ``start``, and ``operator`` and ``product`` are optional filters. Only the
    matching cycles are correlated. Null codes form their own groups, so every ``level`` sums to the
    same cycle count.
    """
    cycles = read_cycles(
        spark, data_dir, CycleFilter([(start, end or start)], operator, product), rules
    )
    columns = GROUPING_LEVELS["detail"]

    def build_group_key(level: str) -> Column:
        keys = {
            name: when(lit(name in GROUPING_LEVELS[level]), col(name))
            for name in columns
        }
        return struct(*alias_columns(level=lit(level), **keys))

    return (
        cycles.select(
            inline(array(*map(build_group_key, GROUPING_LEVELS))),
            *cycles.drop(*columns).columns,
        )
        .groupBy("level", *columns)
        .agg(
            *alias_columns(
                cycles=count("*"),
                finished_cycles=count_if(is_finished()),
                discarded_cycles=count_if(is_overlong(rules)),
                machine_seconds=F.sum("total_seconds"),
                first_request=F.min("timestamp_conveyor"),
                last_request=F.max("timestamp_conveyor"),
            )
        )
    )


def count_by_rule_set(events: PlantEvents, rule_sets: Mapping[str, Rules]) -> DataFrame:
    """Compute the ``rule_change_impact`` counts per rule set, line and date.

    The logs are correlated once, using the longest open window. A shorter window only needs to
    filter out the facts whose reading or scan falls after its end.
    """
    longest_window_rules = max(
        rule_sets.values(),
        key=lambda rules: rules.open_window_seconds,
        default=DEFAULT_RULES,
    )
    windows = windows_with_scans(events.requests, events.scans, longest_window_rules)
    rule_dicts = [
        {"rule_set": name, **asdict(rules), "audit_mask": sum(set(rules.audit_bits))}
        for name, rules in rule_sets.items()
    ]
    exploded_rules = inline(
        from_json(lit(json.dumps(rule_dicts)), f"array<struct<{_RULE_SET_SCHEMA}>>")
    )

    time = col("timestamp_equipment")
    status = col("field_24")
    window_end = coalesce(
        "next_conveyor", plus_seconds("timestamp_conveyor", col("open_window_seconds"))
    )
    in_window = (col("code_timestamp") <= window_end) & (time <= window_end)
    process_end = F.min(when(in_window & has_milestone(status, "process_end"), time))
    closed_at = coalesce(process_end, F.max(when(in_window, time)))
    total_seconds = seconds_between(F.min(when(in_window, time)), closed_at)
    is_interrupted = isnotnull("next_conveyor") & ~col("is_audited")
    window_metrics = alias_columns(
        facts=count_if(in_window),
        is_completed=count_if(in_window & array_contains("completed_words", status))
        > 0,
        is_overlong=total_seconds > F.max("overlong_seconds"),
        is_audited=count_if(in_window & (status.bitwiseAND(col("audit_mask")) != 0))
        > 0,
    )
    return (
        build_facts(windows, events.readings, keep="intervals")
        .select("*", exploded_rules)
        .groupBy("rule_set", "line_id", "timestamp_conveyor", "next_conveyor")
        .agg(*window_metrics)
        .groupBy(
            "rule_set", "line_id", to_date("timestamp_conveyor").alias("process_date")
        )
        .agg(
            *alias_columns(
                requests=count("*"),
                facts=F.sum("facts"),
                cycles=count_if(col("facts") > 0),
                completed_cycles=count_if("is_completed"),
                discarded_cycles=count_if("is_overlong"),
                interrupted_requests=count_if(is_interrupted),
            )
        )
    )


def rule_change_impact(
    spark: SparkSession, data_dir: str, rule_sets: Mapping[str, Rules] = RULE_SETS
) -> DataFrame:
    """Count each line's requests, facts and cycles per date under several named rule sets.

    Nothing is persisted, so a change can be evaluated before ``restate_statistics`` applies it.
    """
    return count_by_rule_set(PlantEvents.read(spark, data_dir), rule_sets)
