"""Command-line runner: run one query and write its output.

    python -m reviewlake tables QUERY TABLES_DIR OUTPUT [--work FOLDER] [--needle TEXT] [--limit K]
    python -m reviewlake text QUERY OUTPUT INPUT [INPUT ...] [--work FOLDER] [--needle TEXT] [--limit K]

``tables`` reads ``<TABLES_DIR>/<table>.parquet``. ``text`` runs the core programs straight on
``::`` text files or folders: ``word_count`` (text), ``entity_counts``, ``businesses_by_address``,
``top_rated`` and ``ratings_ranked`` (dump), ``top_rated_details`` (dump, businesses ...) and
``reviews_in_area`` and ``reviews_by_address`` (businesses ..., reviews). Business files given to
``reviews_by_address`` are read in the order given, line by line, so the last line of a business wins.

``--needle`` is the text that an address or area must contain and ``--limit`` the length of a top list,
for the queries that have one.

Report queries write ``key<TAB>value`` text lines: sorted by key for listings and counts, in rank
order for rankings. Every other query writes a Parquet table. An existing OUTPUT folder is refused.
``top_rated_details`` runs as two stages, writing the intermediate means under ``--work`` (by
default next to OUTPUT); started again after a stop, it resumes from a complete intermediate.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from reviewlake import jobs
from reviewlake.operators.ordering import sort_by_key
from reviewlake.plans import areas, ratings, records, reports, words
from reviewlake.sources import tables, text
from reviewlake.sources.reports import write_key_values

# Queries delivered as key-sorted text reports: query -> (key column, value column).
SORTED_REPORTS = {
    "word_count": ("word", "n"),
    "entity_counts": ("record_type", "n"),
    "businesses_by_address": ("business_id", "label"),
    "reviews_in_area": ("user_id", "review_text"),
    "reviews_by_address": ("user_id", "review_text"),
}
# Queries delivered as text reports in their rank order.
RANKED_REPORTS = {
    "top_rated": ("business_id", "avg_stars"),
    "ratings_ranked": ("business_id", "avg_stars"),
}


def available_queries() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def check_options(name: str, options: dict[str, str | int]) -> None:
    """Refuses options that a query doesn't take."""
    unknown = options.keys() - inspect.signature(getattr(jobs, name)).parameters.keys()
    if unknown:
        raise ValueError(f"{name} takes no {' or '.join(sorted(unknown))}")


def write_output(
    spark: SparkSession, name: str, tables_dir: str, output: str, work: str | None = None, **options: str | int
) -> None:
    """Run a query on a folder of tables and write its report or table. ``options``: ``needle``, ``k``."""
    check_options(name, options)
    if name == "top_rated_details":
        reports.resumable_top_rated_details(
            spark,
            tables.dump_lines(spark, tables_dir),
            tables.business_file(spark, tables_dir),
            work or output.rstrip("/") + "-intermediate",
            output=output,
            **options,
        )
        return
    df: DataFrame = getattr(jobs, name)(spark, tables_dir, **options)
    if name in SORTED_REPORTS:
        key, value = SORTED_REPORTS[name]
        write_key_values(sort_by_key(df, key), output, key, value)
    elif name in RANKED_REPORTS:
        key, value = RANKED_REPORTS[name]
        write_key_values(df, output, key, value)
    else:
        df.write.mode("errorifexists").parquet(output)


# Core programs on text files: query -> least number of inputs.
TEXT_INPUTS = {
    "word_count": 1,
    "entity_counts": 1,
    "businesses_by_address": 1,
    "top_rated": 1,
    "ratings_ranked": 1,
    "top_rated_details": 2,
    "reviews_in_area": 2,
    "reviews_by_address": 2,
}


def write_text_output(
    spark: SparkSession, name: str, inputs: list[str], output: str, work: str | None = None, **options: str | int
) -> None:
    """Run a core program on text files and write its report. ``options``: ``needle``, ``k``."""
    check_options(name, options)
    if len(inputs) < TEXT_INPUTS[name]:
        raise ValueError(f"{name} takes {TEXT_INPUTS[name]} or more input paths")
    if name == "top_rated_details":
        dump, *business_paths = inputs
        reports.resumable_top_rated_details(
            spark,
            text.read_lines(spark, dump),
            text.read_lines(spark, business_paths),
            work or output.rstrip("/") + "-intermediate",
            output=output,
            **options,
        )
        return
    if name in ("reviews_by_address", "reviews_in_area"):
        *business_paths, review_path = inputs
        reviews = text.read_lines(spark, review_path)
        if name == "reviews_by_address":
            df = areas.reviews_by_address(reviews, text.read_ordered(spark, business_paths), order=["pos"], **options)
        else:
            df = areas.reviews_in_area(reviews, text.read_lines(spark, business_paths), **options)
    else:
        run = {
            "word_count": words.word_count,
            "entity_counts": records.entity_counts,
            "businesses_by_address": records.businesses_by_address,
            "top_rated": ratings.top_rated,
            "ratings_ranked": ratings.ratings_ranked,
        }[name]
        df = run(text.read_lines(spark, inputs), **options)
    if name in SORTED_REPORTS:
        key, value = SORTED_REPORTS[name]
        write_key_values(sort_by_key(df, key), output, key, value)
    else:
        key, value = RANKED_REPORTS[name]
        write_key_values(df, output, key, value)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reviewlake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    modes = parser.add_subparsers(dest="mode", required=True)
    on_tables = modes.add_parser("tables", help="run a query over a folder of Parquet tables")
    on_tables.add_argument("query", choices=available_queries())
    on_tables.add_argument("tables_dir")
    on_tables.add_argument("output")
    on_text = modes.add_parser("text", help="run a core program on text files")
    on_text.add_argument("query", choices=sorted(TEXT_INPUTS))
    on_text.add_argument("output")
    on_text.add_argument("inputs", nargs="+")
    for mode in (on_tables, on_text):
        mode.add_argument("--work", default=None)
        mode.add_argument("--needle", default=None)
        mode.add_argument("--limit", dest="k", type=int, default=None)
    args = parser.parse_args(argv)
    options = {name: value for name, value in (("needle", args.needle), ("k", args.k)) if value is not None}
    spark = SparkSession.builder.appName(f"reviewlake-{args.query}").getOrCreate()
    if args.mode == "tables":
        write_output(spark, args.query, args.tables_dir, args.output, args.work, **options)
    else:
        write_text_output(spark, args.query, args.inputs, args.output, args.work, **options)
