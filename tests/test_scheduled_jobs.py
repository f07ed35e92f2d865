"""Tests for stateful jobs that run incrementally as new input files arrive."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from shutil import copyfile

import pytest

from ackline import jobs
from ackline.jobs.consuming import count_texts_across_topics
from ackline.jobs.sites import JobWorkspace, accepts_folder, topic_name
from ackline.streaming.faults import PlannedFailure
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.queues import add_numbers
from tests.test_jobs import (
    MAX_CONCURRENT_JOBS,
    NONDETERMINISTIC_COLUMNS,
    REFERENCE_QUERIES,
)

# Dead-lettering is not reversed, even if the message's acknowledgement arrives in a later file.
GROWING_TABLES = {"dead_letter_messages": "subscriptions"}
STATEFUL_JOBS = [name for name in jobs.__all__ if accepts_folder(getattr(jobs, name))]


def run_while_growing(spark, name, source: Path, place: Path):
    """Run a job without each growing table's first two files, then add them and rerun it."""
    late_files = set(
        source.glob(f"{GROWING_TABLES.get(name, '*')}.parquet/part-[01].parquet")
    )
    for files in (set(source.glob("*/*.parquet")) - late_files, late_files):
        for file in files:
            destination = place / "tables" / file.relative_to(source)
            destination.parent.mkdir(parents=True, exist_ok=True)
            copyfile(file, destination)
        result = getattr(jobs, name)(spark, f"{place}/tables", f"file:{place}/site")
    return result.toArrow()


@pytest.fixture(scope="module")
def runs(request, spark, odd_dir, tmp_path_factory):
    test = test_two_runs_on_growing_tables_equal_one_on_the_whole
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.obj is test
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    work_dirs = {name: tmp_path_factory.mktemp(name) for name in names}
    yield {
        n: pool.submit(run_while_growing, spark, n, Path(odd_dir), work_dirs[n])
        for n in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_two_runs_on_growing_tables_equal_one_on_the_whole(spark, odd_dir, runs, name):
    result = runs[name].result().drop_columns(NONDETERMINISTIC_COLUMNS.get(name, []))
    if name in REFERENCE_QUERIES:
        assert_matches_sql(result, odd_dir, REFERENCE_QUERIES[name])
    else:
        assert collect_sorted_rows(result) == collect_sorted_rows(
            getattr(jobs, name)(spark, odd_dir)
        )


@pytest.mark.parametrize("job", [jobs.drop_publisher_retries, jobs.archive_by_day])
def test_rerun_without_new_files_writes_no_data(spark, odd_dir, tmp_path, job):
    initial_rows = collect_sorted_rows(job(spark, odd_dir, str(tmp_path)))
    initial_files = set(tmp_path.rglob("*.parquet"))
    assert collect_sorted_rows(job(spark, odd_dir, str(tmp_path))) == initial_rows
    assert set(tmp_path.rglob("*.parquet")) == initial_files


def test_failures_are_injected_only_in_temporary_workspaces(spark, tmp_path):
    JobWorkspace.open(spark, str(tmp_path)).crash().strike()
    with pytest.raises(PlannedFailure):
        JobWorkspace.open(spark).crash().strike()


def test_topic_union_counts_per_topic_and_drains_both_backlogs(spark, tmp_path):
    workspace = JobWorkspace.open(spark, str(tmp_path))
    for origin, numbers in {"long": [1, 22, 22, 1, 1], "short": [22]}.items():
        add_numbers(workspace.broker, numbers, topic_name(origin))
    counts = collect_sorted_rows(
        count_texts_across_topics(workspace, {"long": 3, "short": 1})
    )
    assert counts == [("long", "1", 3, 1), ("long", "22", 2, 2), ("short", "22", 1, 2)]
    assert not any(
        workspace.subscribe(origin).subscription.backlog()
        for origin in ("long", "short")
    )
