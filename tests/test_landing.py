"""Landed files are loaded once each, unchanged; streams take a table as file or folder."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone
from pathlib import Path

import pytest

from draftlens.sources import landing
from draftlens.sources.landing import load_landed_files
from draftlens.streaming.squads import run_stream_squad_upsert
from draftlens.streaming.transfers import run_stream_transfer_success

# Made-up documents: an object, an error page, an empty file, odd names and line ends.
_FIRST = {
    "entry/7/event/3/1792667971.json": '{"picks": []}\r\n',
    "bootstrap-static/10.json": "<html>é</html>",
    "event/8/live/20.json": "",
    "draft/league/12/transactions/30.json": " \n\n",
}
_SECOND = {"game/40.json": '"text"', "draft/12/choices/late.json": "{}", "element-summary/5/50.json": "{", "a b+%41/6.json": "x"}


def _write(folder: Path, files: dict[str, str]) -> None:
    for name, body in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(body.encode())


def test_each_run_loads_only_added_files(spark):
    base = Path(tempfile.mkdtemp(prefix="draftlens-test-"))
    landing, store = base / "files", str(base / "store")
    _write(landing, _FIRST)
    assert {r.run for r in load_landed_files(spark, str(landing), store, 1).collect()} == {1}
    # A loaded file isn't opened again: what replaces it here must not show.
    (landing / "bootstrap-static/10.json").write_text("changed")
    _write(landing, _SECOND)
    found = load_landed_files(spark, f"file://{landing}", store, 2).collect()
    assert {r.file_name: (r.run, r.body) for r in found} == {
        **{name: (1, body) for name, body in _FIRST.items()}, **{name: (2, body) for name, body in _SECOND.items()}
    }
    assert len(found) == len(_FIRST) + len(_SECOND)
    again = load_landed_files(spark, str(landing), store, 3).collect()
    assert sorted(again) == sorted(found)
    requests = {r.file_name: (r.endpoint, r.id, r.event) for r in found}
    assert requests == {
        "entry/7/event/3/1792667971.json": ("entry/event", 7, 3),
        "bootstrap-static/10.json": ("bootstrap-static", None, None),
        "event/8/live/20.json": ("event/live", None, 8),
        "draft/league/12/transactions/30.json": ("draft/league/transactions", 12, None),
        "game/40.json": ("game", None, None),
        "draft/12/choices/late.json": ("draft/choices", 12, None),
        "element-summary/5/50.json": ("element-summary", 5, None),
        "a b+%41/6.json": ("a b+%41", None, None),
    }
    times = {r.file_name: r.fetched_at for r in found}
    assert times["draft/12/choices/late.json"] is None
    assert times["game/40.json"].astimezone(timezone.utc) == datetime(1970, 1, 1, 0, 0, 40, tzinfo=timezone.utc)


@pytest.mark.parametrize("job, tables", [
    (run_stream_squad_upsert, ["gw_squads"]),
    (run_stream_transfer_success, ["transactions", "league_entries"]),
])
def test_streams_take_tables_stored_as_folders(spark, sf0001, job, tables):
    folder = tempfile.mkdtemp(prefix="draftlens-test-")
    for name in tables:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    whole, parts = job(spark, sf0001).collect(), job(spark, folder).collect()
    assert whole and sorted(map(str, whole)) == sorted(map(str, parts))


def test_files_are_listed_in_tasks_and_loaded_in_batches(spark, monkeypatch):
    base = Path(tempfile.mkdtemp(prefix="draftlens-test-"))
    names = [f"entry/{i}/event/{i % 3}/{i}.json" for i in range(60)]
    # Made-up documents; the last two are hidden or unfinished.
    _write(base / "files", dict.fromkeys([*names, ".6.json.crc", "_temporary/7.json"], "{}"))
    # Replaced in this process alone: tasks still list folders, the driver can't.
    monkeypatch.setattr(landing.fs, "FileSystem", None)
    found = load_landed_files(spark, str(base / "files"), str(base / "store"), 1, files_per_batch=25)
    assert sorted(r.file_name for r in found.collect()) == sorted(names)
    assert landing.landed_store(spark, str(base / "store/table")).latest_version() == 2
