"""Shared fixtures: one Spark session, the test-data folder, DuckDB checks."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import time

import duckdb
import pandas as pd
import pytest

from pitwall.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()

FEED_TABLES = ["circuits", "constructors", "races", "drivers", "results", "qualifying",
               "lap_times", "pit_stops"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", shuffle_partitions=8, app_name="pitwall-tests")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


def duck(sql: str, folder: str) -> pd.DataFrame:
    """Run reference SQL in DuckDB over the feed tables of ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    """Make a value from Spark or DuckDB comparable: numbers as rounded floats,
    dates and times as text, NaN and NaT as None."""
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if hasattr(value, "item") and not isinstance(value, (str, bytes, pd.Timestamp)):
        try:
            value = value.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, decimal.Decimal)):
        value = float(value)
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, (pd.Timestamp, datetime.datetime)):
        if isinstance(value, pd.Timestamp):
            value = value.to_pydatetime()
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if value.time() == datetime.time(0):
            return value.date().isoformat()
        return value.isoformat(sep=" ")
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def rows_of(df: pd.DataFrame, columns=None) -> list[tuple]:
    cols = list(columns or df.columns)
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, type(v).__name__, v if v is not None else 0)
                                           for v in r))


def spark_rows(df, columns=None) -> list[tuple]:
    cols = list(columns or df.columns)
    pdf = pd.DataFrame([tuple(r) for r in df.select(*cols).collect()], columns=cols)
    return rows_of(pdf, cols)


def assert_same_rows(spark_df, expected: pd.DataFrame, columns=None):
    cols = list(columns or spark_df.columns)
    got = spark_rows(spark_df, cols)
    want = rows_of(expected, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
