"""Tests that the README and job guide stay in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from boardfoot import open_metrics
from boardfoot.jobs import JOBS
from tests.samples import line
from tests.support import assert_same_rows, write_feed_file

ROOT = Path(__file__).parents[1]

LAYERS = [
    "session",
    "functions",
    "sources",
    "operators",
    "streaming",
    "star",
    "semantic",
]


def test_job_guide_lists_every_job_with_docstring_summary():
    guide = (ROOT / "docs" / "jobs.md").read_text(encoding="utf-8")
    for name, job in JOBS.items():
        assert f"### {name}\n\n{job.__doc__.splitlines()[0]}" in guide


def test_readme_metric_definition_returns_expected_rows(spark, landing, tmp_path):
    (example,) = re.findall(
        r"```yaml\n(.*?)```",
        (ROOT / "README.md").read_text(encoding="utf-8"),
        re.DOTALL,
    )
    path = tmp_path / "example.yaml"
    path.write_text(example, encoding="utf-8")
    small_sale = line(3)
    old_sale = line(4, qty=900, order_date_key=20241231)
    write_feed_file(
        landing,
        "fact_sales",
        [line(1, qty=100), line(2, qty=300), small_sale, old_sale],
    )

    result_df = open_metrics(spark, str(landing), definition=str(path)).query(["Mill"])

    assert_same_rows(result_df, [("Aldermoss", 4000.0, 2, 2000.0)])


def test_layers_do_not_import_higher_layers():
    package = ROOT / "boardfoot"
    for position, layer in enumerate(LAYERS, 1):
        for path in (*package.glob(f"{layer}.py"), *package.glob(f"{layer}/*.py")):
            imported = re.findall(
                r"^from boardfoot\.(\w+)",
                path.read_text(encoding="utf-8"),
                re.MULTILINE,
            )
            assert set(imported) <= set(LAYERS[:position]), path
