"""Tests that the README examples run as written and that JOBS.md lists every job."""

from __future__ import annotations

import re
from pathlib import Path

from ackline import jobs

README_PATH = Path(__file__).resolve().parents[1] / "README.md"


def test_readme_examples_run_in_order(spark, tmp_path):
    examples = re.findall(r"```python\n(.*?)```", README_PATH.read_text(), re.DOTALL)
    exec("\n".join(examples), {"spark": spark, "shared": f"file:{tmp_path}"})
    assert spark.read.parquet(f"{tmp_path}/billing").count() == 10_000


def test_every_job_is_documented():
    documented_jobs = re.findall(
        r"^\| `(\w+)`", README_PATH.with_name("JOBS.md").read_text(), re.MULTILINE
    )
    assert sorted(documented_jobs) == jobs.__all__
