"""Column expressions: time texts, start instants, names, weekly windows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from pitwall.functions.text import blank_piece, full_name, joined_ref
from pitwall.functions.timing import duration_ms, start_timestamp_utc
from pitwall.streaming.windows import weekly_window


def test_duration_texts(spark):
    cases = [("1:23.456", 83456), ("59.999", 59999), ("12:00.001", 720001), ("0.000", 0),
             ("1:60.000", None), ("1:23.45", None), ("", None), (None, None), ("\\N", None),
             ("  21.5", None), ("123:05.250", 7385250)]
    df = spark.createDataFrame(cases, "t STRING, want BIGINT")
    got = [(r.t, r.v, r.want) for r in df.select("t", duration_ms(F.col("t")).alias("v"), "want").collect()]
    for text, value, want in got:
        assert value == want, text


def test_start_instant_in_utc_whatever_the_session_zone(spark):
    rows = [(datetime.date(2021, 3, 28), "14:05:00"), (datetime.date(2021, 3, 28), "14:00"),
            (datetime.date(2021, 3, 28), "\\N"), (datetime.date(2021, 3, 28), None),
            (datetime.date(2021, 3, 28), "25:00:00")]
    df = spark.createDataFrame(rows, "d DATE, t STRING")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = [r[0] for r in df.select(F.unix_micros(start_timestamp_utc(F.col("d"), F.col("t"))))
                  .collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    expected = int(datetime.datetime(2021, 3, 28, 14, 5, tzinfo=datetime.timezone.utc).timestamp()) * 10**6
    assert micros == [expected, None, None, None, None]


def test_names(spark):
    df = spark.createDataFrame([("Ana", "Lima "), (None, "X"), ("Jo", None), ("Mary Ann", "de la Cruz")],
                               "f STRING, s STRING")
    names = [r[0] for r in df.select(full_name(F.col("f"), F.col("s"))).collect()]
    assert names == ["Ana Lima ", None, None, "Mary Ann de la Cruz"]
    parts = spark.createDataFrame([("Ana Lima",), ("Mono",), (None,), ("A B C",)], "n STRING").select(
        blank_piece(F.col("n"), 0), blank_piece(F.col("n"), 1)).collect()
    assert [tuple(r) for r in parts] == [("Ana", "Lima"), ("Mono", None), (None, None), ("A", "B")]
    refs = spark.createDataFrame([("ham", "HAM"), ("x", "\\N"), ("y", None)], "r STRING, c STRING")
    assert [r[0] for r in refs.select(joined_ref(F.col("r"), F.col("c"))).collect()] == \
        ["ham-HAM", "x-\\N", None]


def test_weekly_windows_end_sunday_22h_utc(spark):
    instants = [datetime.datetime(2021, 3, 21, 21, 59), datetime.datetime(2021, 3, 21, 22, 0),
                datetime.datetime(2021, 3, 14, 22, 0)]
    df = spark.createDataFrame([(i,) for i in instants], "ts TIMESTAMP")
    got = [(r.window_end, r.batch_date) for r in weekly_window(df, "ts").collect()]
    assert got == [(datetime.datetime(2021, 3, 21, 22, 0), "2021-03-21"),
                   (datetime.datetime(2021, 3, 28, 22, 0), "2021-03-28"),
                   (datetime.datetime(2021, 3, 21, 22, 0), "2021-03-21")]
