"""Streaming jobs over small landed files: final results equal the batch queries, and a job stopped
and started again on the same folders neither loses nor repeats rows. Rows are made up for the tests."""

from __future__ import annotations

import datetime
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import business, lines_df, record, review, rows
from reviewlake.plans import areas, ratings, records, words
from reviewlake.streaming import jobs as sj
from reviewlake.streaming import sources as ss
from reviewlake.streaming.sinks import STATE_PARTITIONS, run_to_end, session_settings, write_snapshot

DUMP_SCHEMA = "file_name STRING, line_no BIGINT, landed_at TIMESTAMP, value STRING"


class Landing:
    """A landing folder: each added file becomes one Parquet file, with increasing modification times."""

    def __init__(self, spark, root):
        self.spark, self.root, self.seq = spark, f"{root}/landing", 0

    def add(self, df):
        target = f"{self.root}/{self.seq:05d}"
        df.coalesce(1).write.parquet(target)
        for part in os.listdir(target):
            os.utime(os.path.join(target, part), (1_700_000_000 + self.seq,) * 2)
        self.seq += 1

    @property
    def glob(self):
        return f"{self.root}/*/*.parquet"


def dump_file(spark, name, landed, values, start=1):
    ts = datetime.datetime.fromisoformat(landed)
    return spark.createDataFrame([(name, start + i, ts, v) for i, v in enumerate(values)], DUMP_SCHEMA)


@pytest.fixture
def work(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def test_entity_counts_and_ratings_survive_restart(spark, work):
    land = Landing(spark, work)
    f1 = dump_file(spark, "d/1", "2024-01-01", [review("b1", "4"), business("b1"), record({22: "user"})])
    f2 = dump_file(spark, "d/2", "2024-01-02", [review("b1", "5"), review("b2", "2"), record({22: "tip"})])
    f3 = dump_file(spark, "d/3", "2024-01-03", [review("b2", "3")])
    land.add(f1)
    counts_out, ratings_out = f"{work}/counts", f"{work}/ratings"
    run_to_end(sj.start_entity_counts(ss.landed_dump(spark, land.glob, 1), counts_out, f"{work}/ck1"))
    run_to_end(sj.start_ratings(ss.landed_dump(spark, land.glob, 1), ratings_out, f"{work}/ck2"))
    land.add(f2)
    land.add(f3)
    run_to_end(sj.start_entity_counts(ss.landed_dump(spark, land.glob, 1), counts_out, f"{work}/ck1"))
    run_to_end(sj.start_ratings(ss.landed_dump(spark, land.glob, 1), ratings_out, f"{work}/ck2"))
    everything = f1.unionByName(f2).unionByName(f3)
    assert rows(sj.read_entity_counts(spark, counts_out)) == rows(records.entity_counts(everything))
    got = {r["business_id"]: (r["n_reviews"], r["avg_stars"]) for r in sj.read_ratings(spark, ratings_out).collect()}
    assert got == {"b1": (2, 4.5), "b2": (2, 2.5)}
    assert {k: v[1] for k, v in got.items()} == {r["business_id"]: r["avg_stars"] for r in ratings.ratings_ranked(everything).collect()}


@pytest.mark.parametrize(
    "start",
    [sj.start_entity_counts, sj.start_incremental_ingest, sj.start_dedup_dump, sj.start_ratings, sj.start_review_bursts],
)
def test_state_has_few_partitions(spark, work, start):
    land = Landing(spark, work)
    land.add(dump_file(spark, "d/1", "2024-01-01", [review("b1", "4"), review("b2", "5")]))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "30"}):
        run_to_end(start(ss.landed_dump(spark, land.glob), f"{work}/out", f"{work}/ck"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "30"
    assert len([name for name in os.listdir(f"{work}/ck/state/0") if name.isdigit()]) == STATE_PARTITIONS < 30


@pytest.mark.parametrize("start", [sj.start_incremental_ingest, sj.start_dedup_dump, sj.start_ratings, sj.start_review_bursts])
def test_a_backlog_of_150_mb_is_one_micro_batch(spark, work, start):
    os.makedirs(f"{work}/landing")
    padding = pa.array(["x" * 50_000_000])  # a column that the stream does not read
    for i in range(3):
        file = dump_file(spark, f"d/{i}", "2024-01-01", [review("b1", "4")]).toArrow().append_column("padding", padding)
        pq.write_table(file, f"{work}/landing/{i}.parquet", compression="none", use_dictionary=False, write_statistics=False)
    query = start(ss.landed_dump(spark, f"{work}/landing"), f"{work}/out", f"{work}/ck")
    run_to_end(query)
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [3]


def test_daily_counts_drop_rows_later_than_allowed(spark, work):
    land = Landing(spark, work)
    land.add(dump_file(spark, "d/1", "2024-01-10", [review("b", "4", date="2024-01-10")]))
    land.add(dump_file(spark, "d/2", "2024-01-11", [review("b", "4", date=d) for d in ("2024-01-03", "2024-01-02", "2024-01-04", "")]))
    land.add(dump_file(spark, "d/3", "2024-01-20", [review("b", "4", date="2024-01-20")]))
    land.add(dump_file(spark, "d/4", "2024-01-21", [review("b", "4", date=d) for d in ("2024-01-13", "2024-01-12", "2024-01-03", "2024-01-20")]))
    run_to_end(sj.start_daily_reviews_late(spark, ss.landed_dump(spark, land.glob, 1), f"{work}/out", f"{work}/ck"))
    got = {str(r["review_date"]): r["n_reviews"] for r in sj.read_daily_reviews_late(spark, f"{work}/out").collect()}
    assert got == {"2024-01-10": 1, "2024-01-03": 1, "2024-01-04": 1, "2024-01-20": 2, "2024-01-13": 1}


def test_many_files_make_one_micro_batch_with_the_results_of_single_ones(spark, work):
    land = Landing(spark, work)
    dates = [("2024-01-10",), ("2024-01-03", "2024-01-02"), ("2024-01-20",), ("2024-01-13", "2024-01-12", "2024-01-20")]
    for i, days in enumerate(dates):
        land.add(dump_file(spark, f"d/{i}", f"2024-01-1{i}", [review("b", "4", date=d) for d in days]))
    run_to_end(sj.start_daily_reviews_late(spark, ss.landed_dump(spark, land.glob), f"{work}/out", f"{work}/ck"))
    assert spark.read.parquet(f"{work}/out").select("batch_id").distinct().count() == 1
    got = {str(r["review_date"]): r["n_reviews"] for r in sj.read_daily_reviews_late(spark, f"{work}/out").collect()}
    assert got == {"2024-01-10": 1, "2024-01-03": 1, "2024-01-20": 2, "2024-01-13": 1}


def test_bounded_dedup_passes_the_first_delivery_of_a_micro_batch_on(spark, work):
    land = Landing(spark, work)
    for day in (3, 1, 2):
        land.add(dump_file(spark, "d/1", f"2024-01-0{day}", ["a", "b"][: day % 3 + 1]))
    run_to_end(sj.start_dedup_dump_bounded(ss.landed_dump(spark, land.glob), f"{work}/out", f"{work}/ck"))
    got = sorted((r["line_no"], r["landed_at"].day, r["value"]) for r in sj.read_appended(spark, f"{work}/out").collect())
    assert got == [(1, 1, "a"), (2, 1, "b")]


def test_dedup_and_ingest_remember_positions_across_restart(spark, work):
    land = Landing(spark, work)
    lines = [review("b1", "4"), review("b1", "4"), business("b1")]
    first = dump_file(spark, "d/1", "2024-01-01", lines)
    land.add(first.unionByName(first.limit(1)))  # a stretch delivered twice in one file
    run_to_end(sj.start_dedup_dump(ss.landed_dump(spark, land.glob, 1), f"{work}/dedup", f"{work}/ck1"))
    run_to_end(sj.start_incremental_ingest(ss.landed_dump(spark, land.glob, 1), f"{work}/reviews", f"{work}/ck2"))
    land.add(first.filter("line_no = 2"))  # re-delivered later as its own file
    land.add(dump_file(spark, "d/2", "2024-01-02", [review("b2", "3")]))
    run_to_end(sj.start_dedup_dump(ss.landed_dump(spark, land.glob, 1), f"{work}/dedup", f"{work}/ck1"))
    run_to_end(sj.start_incremental_ingest(ss.landed_dump(spark, land.glob, 1), f"{work}/reviews", f"{work}/ck2"))
    passed = sorted((r["file_name"], r["line_no"]) for r in sj.read_appended(spark, f"{work}/dedup").collect())
    assert passed == [("d/1", 1), ("d/1", 2), ("d/1", 3), ("d/2", 1)]
    ingested = sj.read_appended(spark, f"{work}/reviews")
    assert ingested.columns == records.typed_reviews(first).columns
    assert sorted((r["file_name"], r["line_no"]) for r in ingested.collect()) == [("d/1", 1), ("d/1", 2), ("d/2", 1)]


def test_ingest_fails_the_batch_with_bad_stars(spark, work):
    land = Landing(spark, work)
    land.add(dump_file(spark, "d/1", "2024-01-01", [review("b1", "4"), review("b1", "oops")]))
    with pytest.raises(Exception):
        run_to_end(sj.start_incremental_ingest(ss.landed_dump(spark, land.glob, 1), f"{work}/reviews", f"{work}/ck"))


def test_word_count_and_area_matches_equal_batch(spark, work):
    text_land = Landing(spark, f"{work}/t")
    t1 = lines_df(spark, ["a b  a", ""], file_name="t/1")
    t2 = lines_df(spark, ["   ", "b\tc "], file_name="t/2")
    text_land.add(t1)
    text_land.add(t2)
    run_to_end(sj.start_word_count(ss.landed_lines(spark, text_land.glob, 1), f"{work}/words", f"{work}/ck1"))
    assert rows(sj.read_word_count(spark, f"{work}/words")) == rows(words.word_count(t1.unionByName(t2)))

    side = lines_df(spark, [business("b1", area="Stanford"), business("b2", area="Menlo")], file_name="business/1")
    review_land = Landing(spark, f"{work}/r")
    r1 = lines_df(spark, [" " + review("b1", "5", user_id="u1"), review("b2", "4", user_id="u2")], file_name="review/1")
    r2 = lines_df(spark, [review("b1", "3", user_id="u3"), review("b1", "3", user_id="u3")], file_name="review/2")
    review_land.add(r1)
    run_to_end(sj.start_reviews_in_area(ss.landed_lines(spark, review_land.glob, 1), side, f"{work}/area", f"{work}/ck2"))
    review_land.add(r2)
    run_to_end(sj.start_reviews_in_area(ss.landed_lines(spark, review_land.glob, 1), side, f"{work}/area", f"{work}/ck2"))
    assert rows(sj.read_appended(spark, f"{work}/area")) == rows(areas.reviews_in_area(r1.unionByName(r2), side))


def test_stop_mid_stream_then_restart(spark, work):
    import time

    land = Landing(spark, work)
    files = [dump_file(spark, f"d/{i}", f"2024-01-0{i + 1}", [review(f"b{i % 2}", str(1 + i % 5)) for _ in range(3)]) for i in range(5)]
    for f in files:
        land.add(f)
    out, ck = f"{work}/ratings", f"{work}/ck"
    query = sj.start_ratings(ss.landed_dump(spark, land.glob, 1), out, ck, available_now=False, interval="100 milliseconds")
    deadline = time.time() + 120
    while (query.lastProgress is None or query.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    run_to_end(sj.start_ratings(ss.landed_dump(spark, land.glob, 1), out, ck))
    everything = files[0]
    for f in files[1:]:
        everything = everything.unionByName(f)
    got = {r["business_id"]: (r["n_reviews"], r["avg_stars"]) for r in sj.read_ratings(spark, out).collect()}
    want = {r["business_id"]: r["avg_stars"] for r in ratings.ratings_ranked(everything).collect()}
    assert {k: v[1] for k, v in got.items()} == want
    assert sum(v[0] for v in got.values()) == 15


def test_snapshots_leave_running_results_unchanged(spark, work):
    land = Landing(spark, work)
    out, ck, first, second = (f"{work}/{name}" for name in ("ratings", "ck", "first", "second"))
    for i in range(3):
        land.add(dump_file(spark, f"d/{i}", f"2024-01-0{i + 1}", [review("b1", str(i + 1)), review(f"only{i}", "4")]))
    run_to_end(sj.start_ratings(ss.landed_dump(spark, land.glob, 1), out, ck))
    write_snapshot(spark, out, ["business_id"], first)
    assert {r["business_id"] for r in spark.read.parquet(first).collect()} == {"b1", "only0", "only1"}
    assert rows(sj.read_ratings(spark, out, first)) == rows(sj.read_ratings(spark, out))
    land.add(dump_file(spark, "d/3", "2024-01-04", [review("b1", "5"), review("only0", "2")]))
    run_to_end(sj.start_ratings(ss.landed_dump(spark, land.glob, 1), out, ck))
    write_snapshot(spark, out, ["business_id"], second, previous=first)
    want = {("b1", 4, 2.75), ("only0", 2, 3.0), ("only1", 1, 4.0), ("only2", 1, 4.0)}
    for snapshot in (None, first, second):
        assert {tuple(r) for r in sj.read_ratings(spark, out, snapshot).collect()} == want


def test_ingest_keeps_the_rows_of_an_earlier_table(spark, work):
    land = Landing(spark, work)
    old = dump_file(spark, "d/1", "2024-01-01", [review("b1", "4"), review("b1", "5")])
    table, added = f"{work}/table", f"{work}/added"
    records.typed_reviews(old).write.parquet(table)
    land.add(old.unionByName(dump_file(spark, "d/2", "2024-01-02", [review("b2", "3")])))
    with pytest.raises(ValueError, match="another writer"):
        sj.start_incremental_ingest(ss.landed_dump(spark, land.glob, 1), table, f"{work}/ck")
    for name in ("d/3", "d/4"):
        known = spark.read.parquet(table)
        run_to_end(sj.start_incremental_ingest(ss.landed_dump(spark, land.glob, 1), added, f"{work}/ck", known=known))
        land.add(dump_file(spark, name, "2024-01-03", [review("b2", "1")]))
    both = spark.read.parquet(table).unionByName(sj.read_appended(spark, added))
    assert sorted((r["file_name"], r["line_no"]) for r in both.collect()) == [("d/1", 1), ("d/1", 2), ("d/2", 1), ("d/3", 1)]
