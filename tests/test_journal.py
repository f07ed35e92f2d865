"""Test that the journal serializes concurrent writers and commits records atomically."""

from __future__ import annotations

import pickle
from concurrent.futures import ThreadPoolExecutor

import pytest

from ackline import journal as journal_module
from ackline.journal import Journal, resolve_location


def test_new_journal_is_empty_and_creates_no_files(tmp_path):
    journal = Journal(str(tmp_path / "journal"))
    assert (len(journal), journal.latest(), list(journal)) == (0, None, [])
    assert journal.advance(lambda _: None) is None
    assert not list(tmp_path.iterdir())


def test_new_reader_finds_latest_record_after_each_append(tmp_path, monkeypatch):
    monkeypatch.setattr(journal_module, "RECORDS_PER_FOLDER", 8)
    writer = Journal(str(tmp_path))
    for number in range(70):
        writer.append({"number": number})
        assert Journal(str(tmp_path)).latest()["number"] == number
    assert [record["number"] for record in writer] == list(range(70))


def test_concurrent_updates_are_serialized(tmp_path):
    def increment(_):
        Journal(str(tmp_path)).advance(
            lambda latest: {"n": latest["n"] + 1 if latest else 1}
        )

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(increment, range(200)))
    assert [record["n"] for record in Journal(str(tmp_path))] == list(range(1, 201))
    assert not list(tmp_path.glob("*/_draft-*"))


def test_pickled_journal_contains_only_its_location(tmp_path):
    journal = Journal(str(tmp_path))
    journal.append({"text": "x" * 10_000})
    assert len(pickle.dumps(journal)) < 500
    assert pickle.loads(pickle.dumps(journal)).latest() == journal.latest()


@pytest.mark.parametrize(
    "location", ["/data/a b", "file:/data/a b", "file:///data/a b"]
)
def test_local_paths_and_file_uris_resolve_to_same_path(location):
    filesystem, path = resolve_location(location)
    assert (filesystem.type_name, path) == ("local", "/data/a b")
