from __future__ import annotations

import glob
import math
import os
import sys
from collections import Counter

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .appName("reviewlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck(tables_dir: str, sql: str) -> Counter:
    import duckdb

    con = duckdb.connect()
    for path in glob.glob(f"{tables_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def lines_df(spark, values, file_name="f/00000-0001.txt", landed_at=None):
    """A table of record lines (file_name, line_no, value[, landed_at]) from literal values."""
    import datetime

    if landed_at is None:
        return spark.createDataFrame(
            [(file_name, i + 1, v) for i, v in enumerate(values)], "file_name STRING, line_no BIGINT, value STRING"
        )
    ts = landed_at if isinstance(landed_at, datetime.datetime) else datetime.datetime.fromisoformat(landed_at)
    return spark.createDataFrame(
        [(file_name, i + 1, ts, v) for i, v in enumerate(values)],
        "file_name STRING, line_no BIGINT, landed_at TIMESTAMP, value STRING",
    )


def record(fields: dict[int, str], width: int = 24) -> str:
    """A '::' line with the given fields set and the rest empty; field 23 is '0' so the line is complete."""
    cells = [""] * width
    for i, v in fields.items():
        cells[i] = v
    if width >= 24 and not cells[23]:
        cells[23] = "0"
    return "::".join(cells)


def review(business_id: str, stars: str, user_id: str = "u1", text: str = "good food", date: str = "2024-03-01", review_id: str = "r") -> str:
    return record({0: review_id, 1: text, 2: business_id, 6: date, 8: user_id, 20: stars, 22: "review"})


def business(business_id: str, address: str = "1 Main St, Palo Alto", area: str = "", categories: str = "Food") -> str:
    return record({0: business_id, 1: "Name", 2: business_id, 3: address, 4: area, 10: categories, 22: "business"})
