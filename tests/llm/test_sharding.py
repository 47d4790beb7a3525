import zlib
from collections import Counter

from reviewlake.llm.sharding import Shard, even_tree, grown_tree, shard_manifest, with_shard


def placed(df, tree):
    return {r.doc_id: r.shard for r in with_shard(df, tree).collect()}


def test_manifest_is_complete_and_slots_have_no_gaps(spark):
    rows = [(i % 900, None if i % 50 == 0 else "é" * (i % 7), 5) for i in range(1000)] + [(None, "x", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = shard_manifest(df, even_tree(7), grown_tree(even_tree(7))).collect()
    texts = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == texts
    for shard in range(7):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 80
    assert all(r.grown_shard in (r.shard, 7) for r in found)
    assert shard_manifest(df.limit(0), even_tree(7), grown_tree(even_tree(7))).collect() == []


def test_every_growth_step_moves_rows_only_into_the_new_shard(spark):
    df = spark.range(4000).withColumnRenamed("id", "doc_id")
    tree = even_tree(9, per_rack=2, racks=2)
    before = placed(df, tree)
    for shards in range(10, 15):
        tree = grown_tree(tree)
        after = placed(df, tree)
        moved = [k for k in before if before[k] != after[k]]
        assert {after[k] for k in moved} == {shards - 1}
        assert 0.6 < len(moved) * shards / 4000 < 1.4
        before = after


def test_weights_set_the_shares_and_confine_movement(spark):
    df = spark.range(20000).withColumnRenamed("id", "doc_id")
    tree = [Shard(0, 0, 0, 1), Shard(0, 0, 1, 2), Shard(0, 1, 2, 3), Shard(1, 2, 3, 4), Shard(1, 2, 4, 0)]
    before = placed(df, tree)
    shares = Counter(before.values())
    assert all(abs(shares[s.shard] / 20000 - s.weight / 10) < 0.015 for s in tree)
    lighter = placed(df, [tree[0]._replace(weight=0.5), *tree[1:]])
    moves = {(before[k], lighter[k]) for k in before if before[k] != lighter[k]}
    # Region 0 and rack 0 hold the shard that lost weight: rows leave them, none enters, and the rest stay.
    assert moves == {(0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (2, 3)}
