"""Tests that scheduled runs update cycles and counts incrementally without rereading old facts."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, pmod, to_date, xxhash64
from taktline.jobs.full_run import full_processing_run
from taktline.plans.correlation import read_facts
from taktline.plans.cycles import build_stored_cycles
from taktline.rules import DEFAULT_RULES
from taktline.sinks.warehouse import Warehouse
from taktline.workspace import materialize
from tests.helpers import assert_same_rows, rows_of, run_reference_query, table
from tests.plants import UNFINISHED_PHASES, Plant, at


def assert_run_matches_reference(warehouse, input_dir):
    """Run the job again and check its counts and four tables against a full recomputation."""
    counts_df = full_processing_run(warehouse.spark, input_dir, warehouse.root)
    assert_same_rows(counts_df, run_reference_query("full_processing_run", input_dir))
    for stats_table in warehouse.statistics_tables():
        assert_same_rows(
            stats_table.read(), run_reference_query(stats_table.spec.name, input_dir)
        )


def setup_open_cycle(spark, tmp_path):
    """Store Tuesday's first cycle as incomplete, then queue its last reading and the next cycle."""
    plant, warehouse = Plant(), Warehouse(spark)
    plant.cycle(at("08:00"))
    plant.cycle(at("+08:00"), UNFINISHED_PHASES)
    full_processing_run(spark, plant.deliver_new(tmp_path), warehouse.root)
    plant.reading(at("+08:05"), 59)
    plant.cycle(at("+09:00"), UNFINISHED_PHASES)
    return plant, warehouse


def test_rule_change_recomputes_all_cycles_of_updated_date(spark, tmp_path):
    plant, warehouse = Plant(), Warehouse(spark)
    plant.cycle(at("08:00"))
    full_processing_run(spark, plant.deliver_new(tmp_path), warehouse.root)
    plant.cycle(at("09:00"))
    rules = replace(DEFAULT_RULES, completed_words=(127,))
    full_processing_run(spark, plant.deliver_new(tmp_path), warehouse.root, rules=rules)
    assert rows_of(warehouse.cycles.read().select("is_completed")) == [(0,), (0,)]


def test_incremental_cycles_match_single_batch_result(spark, data):
    facts_df = read_facts(spark, data["awkward"])
    facts_df = materialize(
        facts_df.withColumn("process_date", to_date("timestamp_conveyor"))
    )
    batch_col = pmod(xxhash64("timestamp_equipment"), lit(3))
    cycles_df = None
    for batch_id in range(3):
        cycles_df = build_stored_cycles(
            facts_df.where(batch_col == batch_id), begun=cycles_df
        )
    assert not facts_df.isEmpty()
    assert_same_rows(cycles_df, build_stored_cycles(facts_df))
