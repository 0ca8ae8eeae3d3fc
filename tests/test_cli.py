"""Tests for the CLI, run in the shared test Spark session."""

from __future__ import annotations

from datetime import date

import pytest

from boardfoot.cli import main
from boardfoot.jobs import JOBS
from boardfoot.sources.literals import create_dataframe
from tests.samples import utc_datetime, line
from tests.support import assert_same_rows, write_feed_file


def test_help_describes_every_job(capsys):
    for arguments in (["--help"], *([name, "--help"] for name in JOBS)):
        with pytest.raises(SystemExit) as exc_info:
            main(arguments)
        assert exc_info.value.code == 0
    help_text = capsys.readouterr().out.split("usage:")[1]
    assert all(name in help_text for name in JOBS)


def test_builds_table_and_runs_adhoc_query(spark, landing, tmp_path, capsys):
    write_feed_file(
        landing,
        "fact_sales",
        [line(1), line(2, mill_id=2, qty=3), line(3, region_id=2)],
    )
    root = str(tmp_path / "root")
    output = str(tmp_path / "answer")
    main(
        [
            "gold_fact_sales",
            "--source",
            str(landing),
            "--lakehouse",
            root,
            "--name",
            "shell",
        ]
    )
    assert "Aldermoss" in capsys.readouterr().out
    assert spark.table("shell_gold.fact_sales").count() == 3

    query_options = {
        "--dimensions": "Mill",
        "--measures": "[Units Sold]",
        "--selections": "{Region: Southeast}",
        "--where": "`Mill` != 'a: b'",
        "--period": "{start: 2025-03-01}",
        "--as-of": "today",
    }
    query_args = [arg for pair in query_options.items() for arg in pair]
    main(
        [
            "metric_view_adhoc_query",
            "--lakehouse",
            root,
            "--output",
            output,
            *query_args,
        ]
    )
    assert_same_rows(spark.read.parquet(output), [("Aldermoss", 10), ("Cedarfen", 3)])


def test_date_passed_as_timestamp_is_parsed_as_midnight_utc(spark, tmp_path):
    write_feed_file(
        tmp_path,
        "fact_sales",
        [
            line(1, landed_at=utc_datetime("2025-08-31 23:59")),
            line(2, landed_at=utc_datetime("2025-09-01")),
        ],
    )
    path_args = [
        "--source",
        str(tmp_path),
        "--lakehouse",
        str(tmp_path / "root"),
        "--output",
        str(tmp_path / "feed"),
    ]
    main(["sales_change_feed", *path_args, "--since", "2025-09-01"])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "feed")).select("order_line_id"), [(2,)]
    )


def test_trains_model_and_scores_request_files(spark, tmp_path):
    write_feed_file(tmp_path, "fact_sales", [line(1)])
    root, requests, output = (
        str(tmp_path / name) for name in ("root", "requests", "answers")
    )
    create_dataframe(
        spark, [(101, 1, "2025-08-01")], "product_id int, region_id int, ds string"
    ).write.parquet(requests)
    main(["forecast_train", "--source", str(tmp_path), "--lakehouse", root])
    main(
        [
            "score_request_files",
            "--source",
            requests,
            "--lakehouse",
            root,
            "--output",
            output,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output),
        [(101, 1, date(2025, 8, 1), 1, date(2025, 9, 1), 10.0)],
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["top_mills"],
        ["refresh", "--source", "feeds"],
        ["on_time_slip", "--source", "feeds", "--as-of", "soon"],
        ["top_mills", "--source", "feeds", "--conf", "no.value"],
        ["top_mills", "--source", "no/such/folder"],
        ["metric_view_adhoc_query", "--source", "feeds", "--dimensions", "Planet"],
    ],
)
def test_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
