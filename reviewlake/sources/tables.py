"""Loaders for the Parquet tables of a review dump, given the folder that holds them.

Every loader reads ``<tables_dir>/<name>.parquet``; Spark prunes columns and pushes filters into
the scan, so loading the whole table here costs nothing until a query asks for its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DUMP_LINES = "dump_lines"
BUSINESS_FILE = "business_file"
REVIEW_FILE = "review_file"
TEXT_LINES = "text_lines"
BUSINESS_CATEGORIES = "business_categories"

DUMP_LINES_SCHEMA = "file_name STRING, line_no BIGINT, landed_at TIMESTAMP, value STRING"
SIDE_FILE_SCHEMA = "file_name STRING, line_no BIGINT, value STRING"
BUSINESS_CATEGORIES_SCHEMA = "business_id STRING, categories STRING"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed dump: file_name, line_no, landed_at, value (one raw record line)."""
    return read_table(spark, tables_dir, DUMP_LINES)


def business_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business side file: file_name, line_no, value."""
    return read_table(spark, tables_dir, BUSINESS_FILE)


def review_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The separate review extract: file_name, line_no, value."""
    return read_table(spark, tables_dir, REVIEW_FILE)


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain text: file_name, line_no, value (one line of prose)."""
    return read_table(spark, tables_dir, TEXT_LINES)


def business_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category lists: business_id, categories (comma list, may be null)."""
    return read_table(spark, tables_dir, BUSINESS_CATEGORIES)
