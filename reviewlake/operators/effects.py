"""Offsets of two linked sets of unknowns: how much each row key and each column key adds to a value.

A rating is the sum of an overall mean, an offset of what is rated and an offset of who rates. The offsets that
minimise the squared error plus a penalty on their size solve one linear system over both sets. The
second set is eliminated, and the first solved for by conjugate gradients, a distributed iteration in
which a product with the system's matrix is two joins and two aggregates over the (row, column) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.sources.paths import stored

MAX_ROUNDS = 500


def two_way_offsets(
    rows: DataFrame, left: str, right: str, value: str, penalty: float = 5.0, tolerance: float = 1e-7
) -> DataFrame:
    """``<left>, n, mean, offset`` for every key of the column ``left``.

    With ``m`` the mean of all values, the offsets ``b`` of ``left`` keys and ``u`` of ``right`` keys minimise the sum
    over all rows of ``(value - m - b - u)^2`` plus ``penalty`` times the sum of all ``b^2`` and ``u^2``. ``penalty`` must
    be above 0, which makes them unique. ``n`` counts the rows of a key and ``mean`` is ``m``. Rows with a null key or
    value take no part.

    Repeated pairs are summed first, so a key with many rows costs one row per partner. Rounds are few: their
    number grows with the square root of how often the busiest keys of both sides meet, over the penalty.
    Every round's vectors are written, so a lost executor repeats at most one round.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    known = rows.select(F.col(left).alias("l"), F.col(right).alias("r"), F.col(value).cast("double").alias("v")).dropna()
    pairs = stored(known.groupBy("l", "r").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("s")), "offset-pairs")
    count, total = pairs.agg(F.sum("n"), F.sum("s")).first()
    mean = total / count if count else 0.0
    excess = (F.sum("s") - mean * F.sum("n")).alias("excess")
    right_keys = pairs.groupBy("r").agg((F.sum("n") + penalty).alias("weight"), excess)
    shares = pairs.join(right_keys, "r").select("l", "r", "n", (F.col("n") / F.col("weight")).alias("share"), "excess")
    shares = stored(shares, "offset-shares")

    def through(vector: DataFrame) -> DataFrame:
        """What ``vector (l, p)`` passes on to every left key by way of the right keys."""
        gathered = shares.join(vector, "l").groupBy("r").agg(F.sum(F.col("n") * F.col("p")).alias("t"))
        return shares.join(gathered, "r").groupBy("l").agg(F.sum(F.col("share") * F.col("t")).alias("passed"))

    start = pairs.groupBy("l").agg(F.sum("n").alias("n"), excess)
    passed = shares.groupBy("l").agg(F.sum(F.col("share") * F.col("excess")).alias("passed"))
    state = start.join(passed, "l").select(
        "l", "n", (F.col("n") + penalty).alias("d"), F.lit(0.0).alias("x"), (F.col("excess") - F.col("passed")).alias("res")
    )
    state = stored(state.withColumn("p", F.col("res") / F.col("d")), "offset-start")
    for _ in range(MAX_ROUNDS):
        image = (F.col("d") * F.col("p") - F.col("passed")).alias("q")
        step = stored(state.join(through(state.select("l", "p")), "l").select(*state.columns, image), "offset-round")
        curve, error, cross, square = step.agg(
            F.sum(F.col("p") * F.col("q")),
            F.sum(F.col("res") * F.col("res") / F.col("d")),
            F.sum(F.col("res") * F.col("q") / F.col("d")),
            F.sum(F.col("q") * F.col("q") / F.col("d")),
        ).first()
        if not curve:
            break
        length = error / curve
        left_over = max(0.0, error - 2 * length * cross + length * length * square)
        residual = F.col("res") - length * F.col("q")
        state = step.select(
            "l",
            "n",
            "d",
            (F.col("x") + length * F.col("p")).alias("x"),
            residual.alias("res"),
            (residual / F.col("d") + left_over / error * F.col("p")).alias("p"),
        )
        if left_over <= tolerance * tolerance:
            break
    else:
        raise RuntimeError(f"offsets did not settle within {MAX_ROUNDS} rounds")
    return state.select(F.col("l").alias(left), "n", F.lit(mean).alias("mean"), F.col("x").alias("offset"))
