import datetime as dt
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from taktline.jobs.maintenance import compact_all, measure_tables
from taktline.operators.lookup import Lookup
from taktline.sinks.table import Table, TableSpec, by_date
from taktline.sources.files import SchemaMismatch
from taktline.workspace import find_paths, get_shared_folder
from tests.helpers import assert_same_rows, list_data_files, measured, rows_of, table

MONDAY = dt.date(2024, 1, 1)
TUESDAY = dt.date(2024, 1, 2)
NOTES = TableSpec(
    "notes",
    "day date, code string, author string, version int",
    key=("day", "code"),
    partitioning=by_date("day"),
    audited=True,
)
FIRST_LOAD = [
    (MONDAY, "a", "first", 5),
    (MONDAY, None, "first", 5),
    (TUESDAY, "a", "first", 5),
]


@pytest.fixture
def rows(spark):
    return lambda *values: table(spark, list(values), NOTES.columns)


@pytest.fixture
def notes(spark, rows, tmp_path):
    notes = Table(spark, str(tmp_path), NOTES)
    notes.append(rows(*FIRST_LOAD))
    return notes


def test_new_table_is_empty_and_accepts_empty_writes(spark, rows, tmp_path):
    notes = Table(spark, str(tmp_path), NOTES)
    for write in (notes.insert_new, notes.upsert, notes.replace):
        write(rows())
    notes.compact()
    assert notes.is_empty() and notes.read().isEmpty()


def test_empty_writes_leave_data_files_unchanged(notes, rows):
    files_before = list_data_files(notes.path)
    for write in (notes.insert_new, notes.upsert, notes.replace):
        write(rows())
    assert list_data_files(notes.path) == files_before


def test_rejects_schema_mismatch(spark, notes, rows, tmp_path):
    with pytest.raises(SchemaMismatch, match="colour should be string but is missing"):
        Table(spark, str(tmp_path), NOTES.extended(NOTES.name, "colour string"))
    with pytest.raises(SchemaMismatch, match="version should be int but is string"):
        notes.upsert(rows().withColumn("version", lit("new")))


def test_insert_new_skips_existing_keys(notes, rows):
    second_load_df = rows(*((MONDAY, code, "second", 6) for code in ("a", None, "b")))
    for _ in range(2):
        notes.insert_new(second_load_df)
        assert_same_rows(notes.read(), [*FIRST_LOAD, (MONDAY, "b", "second", 6)])


def test_upsert_preserves_selected_columns_and_created_at(notes, rows):
    tuesday_files = list_data_files(f"{notes.path}/day={TUESDAY}")
    created_at = notes.scan().first().created_at
    notes.upsert(
        rows((MONDAY, None, "second", None), (MONDAY, "b", "second", 6)),
        keep=["author"],
    )

    assert_same_rows(
        notes.read([MONDAY]),
        [
            (MONDAY, "a", "first", 5),
            (MONDAY, None, "first", None),
            (MONDAY, "b", "second", 6),
        ],
    )
    timestamps = {
        row.code: (row.created_at, row.updated_at)
        for row in notes.scan([MONDAY]).collect()
    }
    now = timestamps["b"][0]
    assert now > created_at
    assert timestamps == {
        "a": (created_at, created_at),
        None: (created_at, now),
        "b": (now, now),
    }
    assert list_data_files(f"{notes.path}/day={TUESDAY}") == tuesday_files


def test_ordered_upsert_keeps_highest_version(notes, rows):
    versions = [
        (TUESDAY, "a", "stale", 4),
        (TUESDAY, "b", "late", 2),
        (TUESDAY, "b", "early", 1),
    ]
    notes.upsert(rows(*versions), order=["version"])
    assert_same_rows(
        notes.read([TUESDAY]), [(TUESDAY, "a", "first", 5), (TUESDAY, "b", "late", 2)]
    )


def test_replace_overwrites_partitions_and_clears_those_without_new_rows(notes, rows):
    notes.replace(
        rows((MONDAY, "b", "second", 6)), [MONDAY, TUESDAY, dt.date(2030, 1, 1)]
    )
    assert rows_of(notes.read()) == [(MONDAY, "b", "second", 6)]


def test_replace_keeps_rows_outside_its_scope(spark, notes, rows):
    keys_df = table(spark, [(MONDAY, "a"), (TUESDAY, "a")], "day date, code string")
    notes.replace(rows(), scope=Lookup(keys_df, NOTES.key))
    assert rows_of(notes.read()) == [(MONDAY, None, "first", 5)]


def test_failed_write_preserves_existing_rows(spark, notes):
    # The second row raises an error at execution time, after the job has started.
    failing_df = spark.range(2).select(
        lit(MONDAY).alias("day"),
        col("id").cast("string").alias("code"),
        when(col("id") > 0, raise_error("made to fail"))
        .otherwise("second")
        .alias("author"),
        lit(6).alias("version"),
    )
    for write in (notes.upsert, notes.append, lambda df: notes.replace(df, [MONDAY])):
        with pytest.raises(Exception, match="made to fail"):
            write(failing_df)
        assert_same_rows(notes.read(), FIRST_LOAD)


def test_task_files_from_killed_run_are_not_committed(notes, rows):
    task_dir = Path(
        notes.path, "_temporary/0/task_202401010000000000_0001_m_000000/day=2024-01-02"
    )
    task_dir.mkdir(parents=True)
    shutil.copy(
        *list_data_files(f"{notes.path}/day={TUESDAY}"),
        task_dir / "part-killed.parquet",
    )
    notes.insert_new(rows((TUESDAY, "b", "second", 6)))
    assert notes.read().count() == len(FIRST_LOAD) + 1


def test_interrupted_partition_overwrite_is_recovered_once(
    spark, notes, rows, tmp_path
):
    # Simulate a writer killed between deleting Monday's old files and moving in the staged ones.
    staging_dir = Path(notes.path, ".spark-staging-killed")
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    Path(notes.path, f"day={MONDAY}").rename(staging_dir / f"day={MONDAY}")

    assert Table(spark, str(tmp_path), NOTES, read_only=True).dates() == [TUESDAY]
    assert_same_rows(Table(spark, str(tmp_path), NOTES).read(), FIRST_LOAD)

    new_row = (MONDAY, "b", "second", 6)
    notes.replace(rows(new_row))
    assert rows_of(Table(spark, str(tmp_path), NOTES).read([MONDAY])) == [new_row]


def test_compaction_preserves_data_and_skips_already_compact_partitions(notes, rows):
    for code in "bcd":
        notes.append(rows((MONDAY, code, "later", 6)))
    expected = notes.scan().collect()
    tuesday_files = list_data_files(f"{notes.path}/day={TUESDAY}")
    assert rows_of(compact_all([notes])) == [("notes", 6, 6, 6, 5, 2)]
    assert_same_rows(notes.scan(), expected)
    assert list_data_files(f"{notes.path}/day={TUESDAY}") == tuesday_files


def test_compaction_continues_after_one_table_fails(
    spark, notes, rows, tmp_path, monkeypatch
):
    other_table = Table(spark, str(tmp_path), replace(NOTES, name="other"))
    for code in "ab":
        other_table.append(rows((MONDAY, code, "first", 5)))
    monkeypatch.setattr(notes, "compact", lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        compact_all([notes, other_table])
    assert len(list_data_files(other_table.path)) == 1
    assert_same_rows(notes.read(), FIRST_LOAD)


def test_tables_are_ranked_by_size_then_name(spark, notes, tmp_path):
    large, empty = (
        Table(spark, str(tmp_path), replace(NOTES, name=name)) for name in ("z", "e")
    )
    large.append(
        spark.range(20_000).selectExpr(
            "DATE '2024-01-01' AS day",
            "sha1(string(id)) AS code",
            "'' AS author",
            "1 AS version",
        )
    )
    size_mib = round(
        sum(path.stat().st_size for path in list_data_files(large.path)) / 2**20, 2
    )
    report = [tuple(row) for row in measure_tables([notes, large, empty]).collect()]
    assert report == [
        ("z", 20_000, size_mib, 1),
        ("e", 0, 0.0, 2),
        ("notes", 3, 0.0, 3),
    ]


def test_overwrite_collects_partition_values_without_per_row_formatting(
    notes, rows, monkeypatch, capsys
):
    save = notes._save
    monkeypatch.setattr(
        notes, "_save", lambda df, *args: df.explain() or save(df, *args)
    )
    notes.replace(rows((MONDAY, "b", "second", 6)), [MONDAY, TUESDAY])
    assert "collect_set(struct(day, day#" in capsys.readouterr().out
    assert rows_of(notes.read()) == [(MONDAY, "b", "second", 6)]


@pytest.mark.usefixtures("quiet_session")
def test_overlapping_load_shuffles_few_rows_and_leaves_no_temp_output(spark, tmp_path):
    def make_batch(num_rows):
        columns = (
            "DATE '2024-01-01' AS day",
            "string(id) AS code",
            "'' AS author",
            "1 AS version",
        )
        return spark.range(0, num_rows, 1, 1).selectExpr(*columns)

    notes = Table(spark, str(tmp_path), NOTES)
    notes.insert_new(make_batch(20_000))
    dirs_before = find_paths(spark, get_shared_folder(spark), "output-*")
    with measured(spark) as metrics:
        notes.insert_new(make_batch(20_001))
    assert notes.read().count() == 20_001 and metrics["shuffled"] < 1000
    assert find_paths(spark, get_shared_folder(spark), "output-*") == dirs_before
