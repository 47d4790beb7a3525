"""Star prediction from review text: a bag-of-words classifier trained on review rows.

Text is lower-cased and cut into letter/digit runs, hashed into a fixed number of features (no
vocabulary is built or collected), and a logistic regression learns one class per star value that occurs
in training. At most ``TRAINING_ROWS`` labelled rows are learned from, picked by
a hash of their text; every text is predicted.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions.numbers import parse_float
from reviewlake.sources import records as rec

TRAINING_ROWS = 1_000_000
NUM_FEATURES = 1 << 16
MIN_STARS, MAX_STARS = 1, 5
TOKEN_PATTERN = r"[^\p{L}\p{N}]+"


class StarModel(NamedTuple):
    """A fitted pipeline and the star value of each of its classes."""

    pipeline: PipelineModel
    stars: list[int]


def _whole_stars(stars: str) -> Column:
    return F.least(F.greatest(F.round(stars), F.lit(MIN_STARS)), F.lit(MAX_STARS)).cast("int")


def star_pipeline(num_features: int = NUM_FEATURES, penalty: float = 0.02) -> Pipeline:
    tokens = RegexTokenizer(inputCol="review_text", outputCol="_tokens", pattern=TOKEN_PATTERN, toLowercase=True)
    terms = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=num_features, binary=True)
    model = LogisticRegression(featuresCol="_features", labelCol="label", regParam=penalty, maxIter=30)
    return Pipeline(stages=[tokens, terms, model])


def train_star_model(reviews: DataFrame, num_features: int = NUM_FEATURES, most_rows: int = TRAINING_ROWS) -> StarModel:
    """Fit on typed review rows (``review_text``, ``stars``), about ``most_rows`` of them where there are more."""
    rows = reviews.filter(F.col("stars").isNotNull() & F.col("review_text").isNotNull())
    rows = rows.select("review_text", _whole_stars("stars").alias("whole"))
    counts = {r["whole"]: r["count"] for r in rows.groupBy("whole").count().collect()}
    if not counts:
        raise ValueError("there is no review with text and stars to learn from")
    stars, share = sorted(counts), most_rows / sum(counts.values())
    if share < 1:
        rows = rows.filter(F.pmod(F.xxhash64("review_text"), F.lit(1_000_000)) < int(share * 1_000_000))
    place = F.array_position(F.array(*[F.lit(s) for s in stars]), F.col("whole")) - 1
    return StarModel(star_pipeline(num_features).fit(rows.withColumn("label", place.cast("double"))), stars)


def predict_stars(model: StarModel, texts: DataFrame) -> DataFrame:
    """Add ``predicted_stars`` (float, 1 to 5) to rows with a ``review_text`` column."""
    scored = model.pipeline.transform(texts.withColumn("review_text", F.coalesce("review_text", F.lit(""))))
    stars = F.get(F.array(*[F.lit(float(s)) for s in model.stars]), F.col("prediction").cast("int"))
    return scored.select(*texts.columns, stars.cast("float").alias("predicted_stars"))


def star_prediction(dump: DataFrame, review_lines: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Train on the dump's review rows and predict the stars of every review-extract line.

    ``file_name, line_no, business_id, user_id, stars, predicted_stars``; ``stars`` is the line's own
    value where it is a number and null otherwise (those lines get a prediction too).
    """
    model = train_star_model(rec.review_rows(dump), num_features)
    extract = rec.extract_reviews(review_lines).select(
        "file_name",
        "line_no",
        "business_id",
        "user_id",
        "review_text",
        parse_float(F.col("stars_text"), malformed="null").alias("stars"),
    )
    return predict_stars(model, extract).drop("review_text")


def star_model_evaluation(lines: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``stars, predicted_stars, n, n_actual, accuracy``: how held-out reviews are predicted.

    One row per pair of a star value that is held out and one that is learned from. A fifth of the reviews is held
    out, by a checksum of the text, so that copies of one review never sit on both sides.
    """
    reviews = rec.review_rows(lines).select("review_text", "stars")
    held = F.crc32(F.coalesce("review_text", F.lit(""))) % 5 == 0
    model = train_star_model(reviews.filter(~held), num_features)
    tested = predict_stars(model, reviews.filter(held)).select(
        _whole_stars("stars").alias("stars"), F.col("predicted_stars").cast("int").alias("predicted_stars")
    )
    found = tested.groupBy("stars").pivot("predicted_stars", model.stars).count().na.fill(0)
    pairs = F.explode(F.array(*[F.struct(F.lit(s).alias("predicted_stars"), F.col(str(s)).alias("n")) for s in model.stars]))
    table = found.select("stars", pairs.alias("pair")).select("stars", "pair.*")
    everything = Window.partitionBy()
    right = F.sum(F.when(F.col("stars") == F.col("predicted_stars"), F.col("n")).otherwise(0)).over(everything)
    return table.select(
        "stars",
        "predicted_stars",
        "n",
        F.sum("n").over(Window.partitionBy("stars")).alias("n_actual"),
        (right / F.sum("n").over(everything)).alias("accuracy"),
    )
