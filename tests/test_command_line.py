import datetime as dt
import re
from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pytest

from taktline.cli import OPERATIONS, build_parser, main
from taktline.registry import available_queries
from taktline.rules import Rules
from taktline.workspace import materialize, resolve_output_folder, get_shared_folder


def test_job_runs_with_options_and_saves_result(spark, data, tmp_path):
    options = [
        "--output-dir",
        str(tmp_path / "tables"),
        "--save",
        str(tmp_path / "result"),
    ]
    main(
        [
            "daily_statistics",
            data["worked"],
            *options,
            "--dates",
            "2024-01-01",
            "2024-01-05",
        ]
    )
    for folder in ("result", "tables/daily_statistics"):
        rows = pd.read_parquet(tmp_path / folder).sort_values("date")
        assert rows.total_processes.tolist() == [6, 0]


def test_cli_options_match_job_parameters(tmp_path):
    parse = build_parser().parse_args
    rules_path = tmp_path / "rules.json"
    rules_path.write_text('{"overlong_seconds": 900}')
    assert parse(
        ["full_processing_run", "logs", "--rules", str(rules_path)]
    ).rules == Rules(600, 900)
    assert parse(["refresh_one_day", "logs", "--date", "2024-05-06"]).date == dt.date(
        2024, 5, 6
    )
    assert parse(["continuous_processing", "logs", "--live"]).live
    with pytest.raises(SystemExit):
        parse(["refresh_one_day", "logs", "--date", "tomorrow"])


def test_every_command_is_listed_in_the_documentation():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    listed = re.findall(r"^\| `(\w+)` \|", markdown, re.MULTILINE)
    assert sorted(listed) == sorted(
        [*available_queries(), *(job.__name__ for job in OPERATIONS)]
    )


def test_workspace_uses_configured_checkpoint_dir(spark):
    base_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert base_dir in spark.sparkContext.getCheckpointDir()
    assert resolve_output_folder(spark).startswith(base_dir) and resolve_output_folder(
        spark
    ) != resolve_output_folder(spark)


def test_cluster_does_not_fall_back_to_temp_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
