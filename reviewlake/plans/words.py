"""Token frequencies of plain text and of review texts.

Tokens: only U+0020 separates; trailing spaces are dropped, leading or doubled spaces give empty
tokens, an empty text gives one empty token and an all-space text none. Case, punctuation, tabs
and no-break spaces stay inside tokens. Counting explodes tokens and aggregates with a map-side
partial count, so frequent words are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import has_tokens, tokens
from reviewlake.operators.aggregates import count_by
from reviewlake.operators.columns import tokenize
from reviewlake.operators.ordering import top_k, top_k_per_group
from reviewlake.operators.sketches import approx_distinct_overall, approx_top_overall
from reviewlake.sources import records as rec
from reviewlake.plans._sql import DUMP_FIELDS, REVIEWS, tokens_of, with_ctes
from reviewlake.sources.paths import stored


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """``word, n``: occurrences of every token over all lines (repeated lines count each time)."""
    return count_by(tokenize(lines, value), "word", "n")


def top_words(lines: DataFrame, k: int = 10, value: str = "value") -> DataFrame:
    """The ``k`` most frequent tokens, ties by word ascending; the empty token competes too."""
    return top_k(word_count(lines, value), "n", "word", k)


def review_word_count(dump: DataFrame) -> DataFrame:
    """``word, n`` over the texts (field 1) of the dump's review rows."""
    texts = rec.review_rows(dump).select("review_text")
    return word_count(texts, "review_text")


def word_ratings(dump: DataFrame) -> DataFrame:
    """``word, n_reviews, avg_stars``: how many reviews use a word and their mean stars. A review counts once
    for each distinct word in it."""
    reviews = rec.review_rows(dump).select("review_text", F.col("stars").cast("double").alias("stars"))
    reviews = reviews.filter(has_tokens("review_text"))
    used = reviews.select("stars", F.explode(F.array_distinct(tokens("review_text"))).alias("word"))
    return used.groupBy("word").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars"))


def word_rating_trends(dump: DataFrame) -> DataFrame:
    """``word, quarter, n_reviews, avg_stars``: :func:`word_ratings` per calendar quarter of the review date, to see
    words whose tone changes. The quarter is its first day, null where the review has no valid date."""
    reviews = rec.review_rows(dump).select(
        "review_text", F.trunc("review_date", "quarter").alias("quarter"), F.col("stars").cast("double").alias("stars")
    )
    used = reviews.filter(has_tokens("review_text")).select(
        "quarter", "stars", F.explode(F.array_distinct(tokens("review_text"))).alias("word")
    )
    return used.groupBy("word", "quarter").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars"))


def business_keywords(dump: DataFrame, k: int = 10) -> DataFrame:
    """``business_id, rank, word, n_reviews, score``: the ``k`` words that set a business's reviews apart.

    ``score`` is the number of its reviews with the word, times the logarithm of how rare the word is among
    businesses, rounded to 6 decimals; ties by word. Empty tokens don't count. Reviews are reduced to one row per
    business and word before anything is joined or ranked.
    """
    reviews = rec.review_rows(dump).select("business_id", "review_text")
    words = F.array_distinct(F.array_remove(tokens("review_text"), ""))
    used = stored(count_by(reviews.select("business_id", F.explode(words).alias("word")), ["business_id", "word"], "n_reviews"), "used-words")
    businesses = reviews.agg(F.count_distinct("business_id")).first()[0]
    spread = count_by(used, "word", "holders")
    score = F.round(F.col("n_reviews") * F.log(F.lit(float(businesses)) / F.col("holders")), 6)
    scored = used.join(spread, "word").select("business_id", "word", "n_reviews", score.alias("score"))
    return top_k_per_group(scored, "business_id", "score", "word", k).select("business_id", "rank", "word", "n_reviews", "score")


def approx_distinct_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """``n_distinct_est``: HyperLogLog estimate of the number of distinct tokens."""
    return approx_distinct_overall(tokenize(lines, value), "word", "n_distinct_est")


def approx_top_words(lines: DataFrame, k: int = 10, value: str = "value") -> DataFrame:
    """``word, n_est``: the ``k`` most frequent tokens estimated with a frequent-items sketch.

    Each partition builds a sketch of bounded size and the sketches merge in two steps, so no
    per-word table is built or shuffled.
    """
    top = approx_top_overall(tokenize(lines, value), "word", k)
    return top.select(F.col("item").alias("word"), F.col("count").cast("double").alias("n_est"))


# What word_count returns, stated in DuckDB SQL over the raw table.
WORD_COUNT_SQL = with_ctes(tokens_of("text_lines", "value")) + "SELECT word, count(*) AS n FROM tokens GROUP BY word"

TOP_WORDS_SQL = WORD_COUNT_SQL + " ORDER BY n DESC, word ASC LIMIT 10"

REVIEW_WORD_COUNT_SQL = (
    with_ctes(DUMP_FIELDS, REVIEWS, tokens_of("reviews", "review_text")) + "SELECT word, count(*) AS n FROM tokens GROUP BY word"
)

WORD_RATINGS_SQL = with_ctes(DUMP_FIELDS, REVIEWS) + """, texts AS (
  SELECT row_number() OVER () AS id, review_text AS t, CAST(stars AS DOUBLE) AS stars FROM reviews
  WHERE review_text = '' OR rtrim(review_text, ' ') <> ''),
used AS (SELECT DISTINCT id, stars, unnest(string_split(rtrim(t, ' '), ' ')) AS word FROM texts)
SELECT word, count(*) AS n_reviews, avg(stars) AS avg_stars FROM used GROUP BY word"""

WORD_RATING_TRENDS_SQL = with_ctes(DUMP_FIELDS, REVIEWS) + """, texts AS (
  SELECT row_number() OVER () AS id, review_text AS t, CAST(stars AS DOUBLE) AS stars,
         CAST(date_trunc('quarter', review_date) AS DATE) AS quarter FROM reviews
  WHERE review_text = '' OR rtrim(review_text, ' ') <> ''),
used AS (SELECT DISTINCT id, quarter, stars, unnest(string_split(rtrim(t, ' '), ' ')) AS word FROM texts)
SELECT word, quarter, count(*) AS n_reviews, avg(stars) AS avg_stars FROM used GROUP BY word, quarter"""

BUSINESS_KEYWORDS_SQL = with_ctes(DUMP_FIELDS, REVIEWS) + """, texts AS (
  SELECT row_number() OVER () AS id, business_id, review_text AS t FROM reviews),
used AS (SELECT DISTINCT id, business_id, unnest(string_split(t, ' ')) AS word FROM texts),
counts AS (SELECT business_id, word, count(*) AS n_reviews FROM used WHERE word <> '' GROUP BY business_id, word),
spread AS (SELECT word, count(*) AS d FROM counts GROUP BY word),
scored AS (
  SELECT c.*, round(n_reviews * ln(CAST((SELECT count(DISTINCT business_id) FROM reviews) AS DOUBLE) / d), 6) AS score
  FROM counts c JOIN spread s ON c.word = s.word)
SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, n_reviews, score FROM scored QUALIFY rank <= 10"""
