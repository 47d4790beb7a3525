"""Compaction of update logs, clean-up of table versions and expiring stream state, each stopped half-way.
All rows are made up for the tests."""

from __future__ import annotations

import datetime
import os
import uuid

import pytest

from conftest import business, lines_df, review, rows
from reviewlake.plans import dimension
from reviewlake.sources import paths
from reviewlake.streaming import jobs as sj
from reviewlake.streaming import sinks
from reviewlake.streaming import sources as ss
from test_streaming import DUMP_SCHEMA, Landing


class Stopped(Exception):
    pass


@pytest.fixture
def work(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def stop_at_removal(monkeypatch, module, number):
    """Makes the ``number``-th removal fail, as if the job had been stopped there."""
    left = iter(range(number - 1))

    def remove(spark, path):
        if next(left, None) is None:
            raise Stopped
        return paths.remove_made(spark, path)

    monkeypatch.setattr(module, "remove_made", remove)


def data_files(folder):
    return sorted(os.path.join(d, f) for d, _, files in os.walk(folder) for f in files if f.endswith((".parquet", ".txt")))


def log_entries(spark, batches):
    entries = [(batch, key, 10 * batch + len(key)) for batch, keys in batches.items() for key in keys.split()]
    return spark.createDataFrame(entries, "batch_id long, k string, v long")


@pytest.mark.parametrize("stop", [None, 1, 3])
def test_compaction_keeps_every_newest_row(spark, work, monkeypatch, stop):
    sinks.write_log(log_entries(spark, {0: "a b c", 1: "a", 2: "bb b", 3: "c", 4: "a"}), work)
    before = rows(sinks.read_update_log(spark, work, ["k"]))
    if stop:
        with monkeypatch.context() as patch:
            stop_at_removal(patch, sinks, stop)
            with pytest.raises(Stopped):
                sinks.compact_log(spark, work, ["k"])
        assert rows(sinks.read_update_log(spark, work, ["k"])) == before
    assert sinks.compact_log(spark, work, ["k"]) == []
    assert rows(sinks.read_update_log(spark, work, ["k"])) == before
    assert len(spark.read.parquet(work).filter("batch_id < 4").collect()) == 4
    assert sinks.compact_log(spark, work, ["k"], closed=True) == []
    assert rows(spark.read.parquet(work).select("k", "v")) == before
    files = data_files(work)
    assert sinks.compact_log(spark, work, ["k"], closed=True) == [] and data_files(work) == files


def test_log_grows_on_after_compaction(spark, work):
    land = Landing(spark, work)

    def run(number):
        land.add(spark.createDataFrame([("f", 1, datetime.datetime(2024, 1, number), business(f"b{number}"))], DUMP_SCHEMA))
        stream = ss.landed_dump(spark, land.glob, 1)
        sinks.run_to_end(sj.start_entity_counts(stream, f"{work}/out", f"{work}/checkpoint"))

    run(1)
    run(2)
    sinks.compact_log(spark, f"{work}/out", ["record_type"], closed=True)
    run(3)
    assert rows(sj.read_entity_counts(spark, f"{work}/out")) == {("business", 3): 1}


def test_only_folders_of_this_process_are_deleted(spark, work, monkeypatch):
    sinks.write_log(log_entries(spark, {0: "a b", 1: "a", 2: "b"}), work)
    files = data_files(work)
    monkeypatch.setattr(paths, "_made", set())
    left = sinks.compact_log(spark, work, ["k"], closed=True)
    assert len(left) == 3 and set(files) <= set(data_files(work))
    assert rows(sinks.read_update_log(spark, work, ["k"])) == {("a", 11): 1, ("b", 21): 1}


@pytest.mark.parametrize("stop", [None, 1, 2, 4])
def test_old_table_versions_go_and_merges_work_on(spark, work, monkeypatch, stop):
    for number in range(3):
        lines = lines_df(spark, [business("b1", f"{number} Main St"), business(f"c{number}")], file_name=f"f/{number}")
        dimension.merge_business_lines(spark, work, lines)
    lines.write.parquet(paths.made(f"{work}/versions/00000004-unfinished"))
    before = rows(dimension.read_business_table(spark, work))
    if stop:
        with monkeypatch.context() as patch:
            stop_at_removal(patch, dimension, stop)
            with pytest.raises(Stopped):
                dimension.remove_old_versions(spark, work)
        assert rows(dimension.read_business_table(spark, work)) == before
    assert dimension.remove_old_versions(spark, work) == []
    assert rows(dimension.read_business_table(spark, work)) == before
    assert len(paths.subfolders(spark, f"{work}/versions")) == len(paths.subfolders(spark, f"{work}/commits")) == 1
    files = data_files(work)
    assert dimension.remove_old_versions(spark, work) == [] and data_files(work) == files
    assert dimension.merge_business_lines(spark, work, lines_df(spark, [business("d")], file_name="f/9")) == 4
    assert dimension.read_business_table(spark, work).count() == sum(before.values()) + 1


def test_positions_are_forgotten_once_no_copy_can_land(spark, work):
    land = Landing(spark, work)
    start = datetime.datetime(2024, 1, 1)
    remembered = []

    def deliver(hours, positions):
        landed = start + datetime.timedelta(hours=hours)
        land.add(spark.createDataFrame([(f"f{p}", 1, landed, f"v{p}") for p in positions], DUMP_SCHEMA))

    def run():
        query = sj.start_dedup_dump_bounded(ss.landed_dump(spark, land.glob, 1), f"{work}/out", f"{work}/checkpoint")
        sinks.run_to_end(query)
        remembered.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])

    deliver(0, range(50))
    deliver(1, range(50, 60))
    run()
    deliver(71, range(20))
    run()
    assert remembered == [60, 60]
    deliver(80, [100])
    deliver(160, [101])
    run()
    assert remembered[-1] <= 2
    found = {r.file_name: r.landed_at for r in sj.read_appended(spark, f"{work}/out").collect()}
    passed = sj.read_appended(spark, f"{work}/out").count()
    assert passed == len(found) == 62
    assert found["f5"] == start and found["f55"] == start + datetime.timedelta(hours=1)


def test_bursts_join_when_a_late_review_arrives(spark, work):
    land = Landing(spark, work)
    for number, date in enumerate(["2024-03-01", "2024-03-15", "2024-03-08", "", "2024-03-23"]):
        landed = datetime.datetime(2024, 4, 1 + number)
        land.add(spark.createDataFrame([(f"f{number}", 1, landed, review("b", str(1 + number), date=date))], DUMP_SCHEMA))
        stream = ss.landed_dump(spark, land.glob, 1)
        sinks.run_to_end(sj.start_review_bursts(stream, f"{work}/out", f"{work}/checkpoint"))
        found = [(str(r.first_date), str(r.last_date), r.n_reviews) for r in sj.read_review_bursts(spark, f"{work}/out").collect()]
        if number == 1:
            assert sorted(found) == [("2024-03-01", "2024-03-01", 1), ("2024-03-15", "2024-03-15", 1)]
    assert sorted(found) == [("2024-03-01", "2024-03-15", 3), ("2024-03-23", "2024-03-23", 1)]
