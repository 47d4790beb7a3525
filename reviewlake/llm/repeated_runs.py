"""Deletes runs of lines that occurred before, anywhere in the corpus.

Each line of a document starts a suffix of it. Suffixes are ranked in order of their first 1, 2, 4, ... lines by
prefix doubling: the rank of ``2k`` lines is the place of the pair of ranks of its two halves among all sorted
pairs. A block that occurs once has its place and leaves, so later rounds only carry repeated text.

Suffixes that share their first ``q`` lines are neighbours in that order, an interval of common prefixes. Two blocks
of a power of two, one at each end of the ``q`` lines, cover them, so their ranks name the interval. Its
first suffix in corpus order is the original, and all others start a later copy.

A run counts from ``least_words`` words on. Every line of a longer repeated run lies in a shortest such run that
starts or that ends at some line of it, so looking at these two per line finds maximal runs to their
last line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.storage import stored

LEAST_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"
NO_ID = -(2**63)
DOC = ["doc_id", "key"]


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, key, n, place, w, a, b)``: the lines with words, numbered with and without the others, their words
    and two hashes."""
    line = F.transform(
        F.split("text", "\n"),
        lambda x, i: F.struct(
            i.alias("place"),
            F.regexp_count(x, F.lit(WORD)).cast("long").alias("w"),
            F.xxhash64(F.lit(1), x).alias("a"),
            F.xxhash64(F.lit(2), x).alias("b"),
        ),
    )
    # The outer form keeps the optimizer from repeating all of the above in a filter for empty arrays.
    lines = docs.select(*DOC, F.posexplode_outer(F.filter(line, lambda x: x["w"] > 0)).alias("n", "line"))
    return stored(lines.filter("n IS NOT NULL").select(*DOC, "n", "line.*"), "corpus-lines")


def _ranked(blocks: DataFrame, by: list[str]) -> DataFrame:
    """``(doc_id, key, n, rank, ...)``: ``blocks`` that occur more than once, with ranks in order of ``by``."""
    repeated = blocks.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").sort(*by)
    ranks = stored(repeated.select(*by, F.monotonically_increasing_id().alias("_rank")), "block-ranks")
    return blocks.join(ranks, by).drop(*by).withColumnRenamed("_rank", "rank")


def _shortest_runs(lines: DataFrame, least_words: int) -> DataFrame:
    """``lines`` in stretches of ``least_words`` words or more, with ``runs``: for each line the shortest run of so
    many words that starts there and the one that ends there, as first line ``n``, lines ``q`` and places."""
    in_order = Window.partitionBy(*DOC).orderBy("n")
    lines = lines.repartition(*DOC).dropDuplicates([*DOC, "n"])
    lines = lines.withColumns(
        {"stretch": F.col("n") - F.row_number().over(in_order), "upto": F.sum("w").over(in_order)}
    ).withColumn("before", F.col("upto") - F.col("w"))
    stretch = Window.partitionBy(*DOC, "stretch")
    lines = lines.withColumn("all", F.sum("w").over(stretch)).filter(F.col("all") >= least_words)
    # Each line has a word, so these frames hold the lines that a run needs and no more.
    ahead = stretch.orderBy("before").rangeBetween(0, least_words - 1)
    behind = stretch.orderBy("upto").rangeBetween(1 - least_words, 0)

    def run(frame):
        ends = F.min("place").over(frame).alias("from"), F.max("place").over(frame).alias("to")
        found = F.struct(F.min("n").over(frame).alias("n"), F.count("n").over(frame).cast("int").alias("q"), *ends)
        return F.when(F.sum("w").over(frame) >= least_words, found)

    runs = F.array_distinct(F.array_compact(F.array(run(ahead), run(behind))))
    return stored(lines.select(*DOC, "n", "rank", runs.alias("runs")), "repeated-lines")


def _block_ranks(lines: DataFrame, levels: int) -> DataFrame:
    """``(doc_id, key, level, n, rank)``: ranks of the repeated blocks of ``2**level`` lines from line ``n`` on."""
    ranks = lines.select(*DOC, "n", "rank")
    found = ranks.withColumn("level", F.lit(0))
    for level in range(1, levels):
        half = 2 ** (level - 1)
        other = F.max("rank").over(Window.partitionBy(*DOC).orderBy("n").rangeBetween(half, half))
        pairs = ranks.withColumn("other", other).filter("other IS NOT NULL")
        ranks = stored(_ranked(pairs, ["rank", "other"]), "suffix-ranks")
        found = found.unionByName(ranks.withColumn("level", F.lit(level)))
    return found


def later_copies(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, key, from, to)``: spans of lines, counted from 0, that occurred earlier in order of ``doc_id``.

    ``docs`` has ``doc_id``, ``key`` (a hash of the text) and ``text``, none of them null.
    """
    lines = _shortest_runs(_ranked(_lines(docs), ["a", "b"]), least_words)
    runs = lines.select(*DOC, F.explode("runs").alias("run")).select(*DOC, "run.*").distinct()
    longest = lines.agg(F.max(F.array_max(F.transform("runs", lambda r: r["q"])))).first()[0] or 1
    blocks = _block_ranks(lines, longest.bit_length())
    runs = runs.withColumn("level", F.length(F.bin("q")) - 1)
    runs = runs.withColumn("last", F.expr("n + q - shiftleft(1, level)"))
    runs = runs.join(blocks.withColumnRenamed("rank", "head"), [*DOC, "level", "n"])
    tails = blocks.withColumnsRenamed({"rank": "tail", "n": "last"})
    runs = stored(runs.join(tails, [*DOC, "level", "last"]).select(*DOC, "q", "head", "tail", "from", "to"), "line-runs")
    where, interval = F.struct(*DOC, "from"), ["q", "head", "tail"]
    firsts = runs.groupBy(*interval).agg(F.count(F.lit(1)).alias("n"), F.min(where).alias("first")).filter("n > 1")
    # Written, so that the join reads both sides from plain shuffles and can split an interval of very many copies.
    firsts = stored(firsts.drop("n"), "first-copies")
    return runs.join(firsts, interval).filter(where != F.col("first")).select(*DOC, "from", "to")


def _kept_spans(copies: DataFrame) -> DataFrame:
    """``(doc_id, key, kept, rest)``: the spans between the copies of a document and where its remainder starts."""
    before = Window.partitionBy("doc_id", "key").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1)
    spans = copies.distinct().withColumn("start", F.coalesce(F.max("to").over(before) + 1, F.lit(0)))
    gap = F.when(F.col("from") > F.col("start"), F.struct("start", (F.col("from") - F.col("start")).alias("n")))
    gaps = F.sort_array(F.collect_list(gap)).alias("kept")
    return spans.groupBy("doc_id", "key").agg(gaps, (F.max("to") + 1).alias("rest"))


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs (doc_id, text, ...)`` without later copies of line runs, and ``removed_lines`` for each row.

    The first copy in order of ``doc_id`` stays. Inside one document a run may repeat too. Lines without words
    neither start nor end a run, and go with the run around them. Null and empty texts stay as they are. Rows
    that are equal in ``doc_id`` and text are treated alike: they don't count as copies of each other. Rows without
    an id come first.
    A column called ``removed_lines`` is replaced.
    """
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    named = docs.select(doc_id.alias("doc_id"), key.alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = _kept_spans(later_copies(named, least_words)).withColumnRenamed("doc_id", "id")
    rows = docs.select(F.struct("*").alias("row"), doc_id.alias("own_id"), key.alias("own"))
    rows = rows.join(cuts, (F.col("own_id") == F.col("id")) & (F.col("own") == F.col("key")), "left")
    rows = rows.withColumn("lines", F.when(F.col("key").isNotNull(), F.split("row.text", "\n")))
    parts = F.transform("kept", lambda g: F.slice("lines", g["start"] + 1, g["n"]))
    tail = F.slice("lines", F.col("rest") + 1, F.greatest(F.size("lines") - F.col("rest"), F.lit(0)))
    rows = rows.withColumn("left", F.concat(F.flatten(parts), tail))
    text = F.when(F.col("key").isNull(), F.col("row.text")).otherwise(F.array_join("left", "\n"))
    removed = F.coalesce(F.size("lines") - F.size("left"), F.lit(0)).cast("long")
    removed = F.when(F.col("key").isNull(), F.lit(0).cast("long")).otherwise(removed)
    return rows.select(F.col("row").withField("text", text).withField("removed_lines", removed).alias("row")).select("row.*")
