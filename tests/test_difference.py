"""Tests that already stored rows are detected without shuffling them."""

import datetime as dt

from taktline.jobs.archiving import archive_facts
from taktline.jobs.facts import correlate_events
from taktline.operators.difference import find_missing_rows
from taktline.sinks.warehouse import Warehouse
from tests.helpers import measured, rows_of, table
from tests.plants import Plant, at


def test_find_missing_rows_matches_anti_join(spark):
    cases = {
        "equal": ([1, None], [None, 1]),
        "new": ([], [1, 1, None]),
        "not offered": ([1], []),
        "as many": ([1, 2], [2, 3]),
        "fewer": ([1, 2, None], [None]),
        "pairs": ([1, 1], [2, 2]),
        None: ([1], [1, 2]),
    }
    existing, incoming = (
        [(key, n) for key in cases for n in cases[key][side]] for side in (0, 1)
    )
    input_dfs = (
        table(spark, rows, "lot string, n int") for rows in (existing, incoming)
    )
    missing_df = find_missing_rows(*input_dfs, ["lot", "n"], ["lot"])
    assert rows_of(missing_df) == rows_of(
        row for row in incoming if row not in existing
    )


def test_archiving_shuffles_facts_for_write_but_not_for_verification(spark, tmp_path):
    plant, warehouse = Plant(), Warehouse(spark)
    for day in range(5):
        plant.unit(at("08:00") + dt.timedelta(day), dict.fromkeys(range(20, 520), 1))
    correlate_events(spark, plant.write(tmp_path), warehouse.root)
    with measured(spark) as metrics:
        archive = archive_facts(warehouse, dt.date.max)
    assert archive.read().count() == 2000 and metrics["shuffled"] < 2100
