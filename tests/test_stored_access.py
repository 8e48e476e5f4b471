"""Test lookups, publishing and archiving of warehouse tables."""

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from taktline.jobs.archiving import ArchiveMismatchError, archive_facts
from taktline.jobs.facts import correlate_events
from taktline.jobs.full_run import full_processing_run
from taktline.jobs.lookups import (
    CODE_DATES,
    find_cycles,
    trace_cycles,
    update_code_index,
)
from taktline.jobs.statistics import process_statistics
from taktline.sinks.published import PublishedTable
from taktline.sinks.table import TableSpec, by_date
from taktline.sinks.warehouse import ARCHIVED_FACTS, Warehouse
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    measured,
    rows_of,
    corrupt_files,
    run_reference_query,
    table,
)
from tests.plants import MONDAY, TUESDAY, UNFINISHED_PHASES, WEDNESDAY, Plant, at

NOTES = TableSpec("notes", "day date, number int", ("day", "number"), by_date("day"))


def notes(spark, counts):
    rows = [(day, number) for day, count in counts.items() for number in range(count)]
    return table(spark, rows, NOTES.columns)


def test_selective_lookup_skips_most_rows_with_or_without_index(spark):
    warehouse = Warehouse(spark)
    # Synthetic rows with hashed codes, so min/max statistics cannot prune any date.
    df = spark.range(60_000).selectExpr(
        "id AS line_id",
        "date_add(DATE '2024-01-01', int(id div 1500)) AS process_date",
        "md5(string(id div 100)) AS operator_code",
        "md5(string(id)) AS order_id",
        "'P1' AS product_code",
    )
    warehouse.processes.append(warehouse.processes.read().unionByName(df, True))
    target_row = df.where("line_id = 31000").first()

    def assert_reads_few_rows(code_type, code, expected_count):
        with measured(spark) as metrics:
            assert find_cycles(warehouse, code_type, [code]).count() == expected_count
        assert metrics["read"] < 3100

    assert_reads_few_rows("operator", target_row.operator_code, 100)
    assert_reads_few_rows("order", target_row.order_id, 1)
    update_code_index(warehouse)
    assert find_cycles(warehouse, "product", ["P1"]).count() == 60_000
    assert (
        find_cycles(warehouse, "order", df.select("order_id").limit(2000)).count()
        == 2000
    )
    intact_partitions = (f"date={target_row.process_date}", f"date={MONDAY}")
    corrupt_files(
        p
        for p in list_data_files(warehouse.processes.path)
        if not p.parent.name.endswith(intact_partitions)
    )
    assert find_cycles(warehouse, "order", [target_row.order_id]).count() == 1


def test_lookups_match_exactly_and_stay_complete_after_partition_updates(
    spark, tmp_path
):
    plant, warehouse = Plant(), Warehouse(spark)

    def get_dates(**filters):
        result = trace_cycles(spark, warehouse.root, **filters)
        return sorted(row.process_date for row in result.collect())

    for hour, operator_code in enumerate(("OP1", "op1", "OP1 ", None), start=10):
        plant.cycle(at(f"{hour}:00"), labels=("P1", operator_code, None))
    process_statistics(spark, plant.write(tmp_path), warehouse.root)
    update_code_index(warehouse)
    assert get_dates(operator="OP1") == [MONDAY] and get_dates(order="unknown") == []

    plant.cycle(at("+08:00"))
    plant.scan(at("10:00:05"), ("P1", "OP2", "WO1"))
    process_statistics(spark, plant.write(tmp_path), warehouse.root, [MONDAY, TUESDAY])
    for _ in range(2):
        assert get_dates(operator="OP1") == [TUESDAY] and get_dates(order="WO1") == [
            MONDAY,
            TUESDAY,
        ]
        assert get_dates(order="WO1", start=TUESDAY, end=WEDNESDAY) == [TUESDAY]
        update_code_index(warehouse)


def test_partition_updates_are_atomic_for_concurrent_readers(spark):
    published = PublishedTable(spark, Warehouse(spark).root, NOTES, "notes_being_read")
    published.release(published.draft(notes(spark, {MONDAY: 10, TUESDAY: 10})))
    stop_event = threading.Event()
    observed_counts = set()

    def poll_table():
        while not stop_event.is_set():
            days = spark.sql(
                "SELECT count(*), max(number) FROM notes_being_read GROUP BY day"
            )
            days = days.collect()
            assert len(days) == 2 and all(
                count == max_number + 1 for count, max_number in days
            )
            observed_counts.update(count for count, _ in days)

    with ThreadPoolExecutor(2) as pool:
        readers = [pool.submit(poll_table) for _ in range(2)]
        try:
            for count in range(20, 70, 10):
                published.release(
                    published.draft(notes(spark, {MONDAY: count, TUESDAY: count}))
                )
        finally:
            stop_event.set()
    assert all(reader.result() is None for reader in readers)
    assert len(observed_counts) > 1 and observed_counts <= set(range(10, 70, 10))


def test_releases_preserve_in_flight_reads_and_survive_catalog_loss(spark):
    root = f"{Warehouse(spark).root}/it's here"
    name = "notes_restored"
    published = PublishedTable(spark, root, NOTES, name)
    published.release(
        published.draft(notes(spark, {MONDAY: 1, TUESDAY: 2, WEDNESDAY: 3}))
    )
    in_flight_df = published.scan().where("day IS NOT NULL")
    assert len(in_flight_df.inputFiles()) == 3
    stale_draft = published.draft(notes(spark, {MONDAY: 9}))
    assert published.scan().count() == 6 and len(published.unused_folders()) == 1

    draft = published.draft(notes(spark, {MONDAY: 1, TUESDAY: 4}))
    published.release(draft)
    assert (
        draft.changed == [str(TUESDAY), str(WEDNESDAY)]
        and len(in_flight_df.collect()) == 6
    )
    with pytest.raises(ValueError, match="another release"):
        published.release(stale_draft)
    with pytest.raises(ValueError, match="is not published from"):
        PublishedTable(spark, Warehouse(spark).root, NOTES, name)
    restored = PublishedTable(spark, root, NOTES, "notes_in_a_new_catalog")
    for tbl in (published, restored):
        assert rows_of(tbl.scan().groupBy("day").count()) == [(MONDAY, 1), (TUESDAY, 4)]


def assert_published(spark, prefix, expected):
    for name, df in expected.items():
        assert_same_rows(spark.table(prefix + name).select(df.schema.names), df)


def reference_statistics(warehouse, data_dir):
    return {
        tbl.spec.name: run_reference_query(tbl.spec.name, data_dir)
        for tbl in warehouse.statistics_tables()
    }


def test_scheduled_run_updates_existing_index(spark, tmp_path):
    plant, warehouse = setup_three_day_warehouse(spark, tmp_path)
    assert warehouse.open(CODE_DATES).is_empty()
    update_code_index(warehouse)
    plant.cycle(at("++09:00"), labels=("P1", "OP2", "WO1"))
    full_processing_run(spark, plant.deliver_new(tmp_path), warehouse.root)
    entries = warehouse.open(CODE_DATES).read().where("code = 'OP2'")
    assert rows_of(entries) == [("operator", "OP2", WEDNESDAY)]
    assert warehouse.processes.changes.reader(CODE_DATES.name).dates == set()


def setup_three_day_warehouse(spark, tmp_path):
    """Load three days of data: line 1 runs daily, line 2 stops during its second Monday cycle."""
    plant, warehouse = Plant(), Warehouse(spark)
    for time in ("23:59", "+23:59", "++08:00"):
        plant.cycle(at(time), UNFINISHED_PHASES)
    for time in ("08:00", "09:00"):
        plant.cycle(at(time), UNFINISHED_PHASES, line=2)
    full_processing_run(spark, plant.deliver_new(tmp_path), warehouse.root)
    return plant, warehouse


def assert_statistics_match_reference(warehouse, data_dir):
    all_facts = warehouse.facts.read().union(warehouse.archive().read())
    assert_same_rows(all_facts, run_reference_query("correlate_events", data_dir))
    for tbl in warehouse.statistics_tables():
        assert_same_rows(tbl.read(), run_reference_query(tbl.spec.name, data_dir))


def test_archive_mismatch_raises_and_retains_live_facts(spark, tmp_path):
    _, warehouse = setup_three_day_warehouse(spark, tmp_path)
    modified_facts = warehouse.facts.read([TUESDAY]).withColumn(
        "order_id", lit("other")
    )
    warehouse.open(ARCHIVED_FACTS).append(modified_facts)
    with pytest.raises(ArchiveMismatchError, match="4 facts"):
        archive_facts(warehouse, WEDNESDAY)
    assert warehouse.facts.read().count() == 20
