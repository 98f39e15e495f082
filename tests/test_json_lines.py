import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from murmur.sources import history
from murmur.sources.json_lines import decode_bytes, decode_post, encode_post, format_utc
from murmur.sources.messages import decode

T0 = dt.datetime(2024, 1, 1, 0, 0, 2)


def _lines(spark, lines):
    return spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "path string, line_no long, line string")


def test_parse_rules(spark):
    lines = [
        "",
        "   ",
        '{"timestamp": "2024-01-01 00:00:02", "text": "a \\u00e9 \\ud83d\\ude00", "sentiment": 0.5}',
        "not json",
        '{"timestamp": "2024-01-01 00:00:02", "text": "cut',
        '{"timestamp": "bad", "text": "t", "sentiment": 0.5}',
        '{"timestamp": "2024-01-01 00:00:02", "text": "t", "sentiment": "x"}',
        '{"timestamp": "2024-01-01 00:00:02", "text": "t"}',
        '{"timestamp": "2024-01-01 00:00:02", "text": "t", "sentiment": 1}',
        '{"timestamp": "2024-01-01 00:00:02", "text": "t", "sentiment": NaN, "lang": "en"}',
        '{"timestamp": "2024-01-01 01:00:02+01:00", "text": "t", "sentiment": 0.1}',
        '{"timestamp": "2024-01-01T00:00:02.250000", "text": "t", "sentiment": -0.1}',
        '{"timestamp": "2024-01-01 00:00:02"} trailing',
        "[1, 2]",
    ]
    rows = history.parse_lines(_lines(spark, lines)).orderBy("line_no").collect()
    got = {r["line_no"]: (r["timestamp"], r["text"], r["sentiment"]) for r in rows}
    assert 1 not in got and 2 not in got
    assert got[3] == (T0, "a é 😀", 0.5)
    assert got[4] == (None, None, None)
    assert got[5] == (None, None, None)
    assert got[6] == (None, "t", 0.5)
    assert got[7] == (T0, "t", None)
    assert got[8] == (T0, "t", None)
    assert got[9] == (T0, "t", 1.0)
    assert got[10] == (T0, "t", None)
    assert got[11] == (T0, "t", 0.1)
    assert got[12] == (T0.replace(microsecond=250000), "t", -0.1)
    assert got[13] == (None, None, None)
    assert got[14] == (None, None, None)


def test_quarantine_reasons(spark):
    lines = [
        "",
        '{"timestamp": "2024-01-01 00:00:02", "text": "t", "sentiment": 0.5}',
        '{"timestamp": "2024-01-01 00:00:02", "text": "t", "sen',
        '{"timestamp": null, "text": "t", "sentiment": "x"}',
        '{"timestamp": "2024-01-01 00:00:02", "text": "t", "sentiment": NaN}',
        '{"timestamp": "2024-01-01 00:00:02", "text": "t", "sentiment": 1, "extra": true}',
    ]
    rows = history.classify_lines(_lines(spark, lines)).orderBy("line_no").collect()
    assert [(r["line_no"], r["reason"]) for r in rows] == [
        (2, None),
        (3, "malformed"),
        (4, "bad_timestamp"),
        (5, "bad_sentiment"),
        (6, None),
    ]


def test_decode_bytes(spark):
    good = json.dumps({"timestamp": "2025-03-24 00:00:05+00:00", "text": "x", "sentiment": 0.25}).encode()
    rows = [(0, 0, T0, bytearray(good)), (0, 1, T0, None), (0, 2, T0, bytearray(b"\xff\xfe{\"a\":1}")), (0, 3, T0, bytearray(good[:-3]))]
    df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")
    got = [(r["timestamp"], r["text"], r["sentiment"]) for r in decode(df).orderBy("offset").collect()]
    assert got[0] == (dt.datetime(2025, 3, 24, 0, 0, 5), "x", 0.25)
    assert got[1:] == [(None, None, None)] * 3


def test_format_utc(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 3, 1, 2, 3),), (dt.datetime(2025, 3, 3, 1, 2, 3, 4500),), (None,)], "t timestamp"
    )
    got = [r[0] for r in df.select(format_utc(F.col("t"))).collect()]
    assert got == ["2025-03-03 01:02:03", "2025-03-03 01:02:03.004500", None]


texts = st.one_of(st.none(), st.text(max_size=40))
scores = st.one_of(st.none(), st.floats(min_value=-1, max_value=1, allow_nan=False))
times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2100, 1, 1)),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(times, texts, scores), min_size=1, max_size=30))
def test_encode_then_decode_is_identity(spark, posts):
    df = spark.createDataFrame(posts, "timestamp timestamp, text string, sentiment double")
    encoded = df.select("*", encode_post(F.col("timestamp"), F.col("text"), F.col("sentiment")).alias("v"))
    back = encoded.select("*", decode_bytes(F.col("v").cast("binary")).alias("d"))
    for r in back.collect():
        assert (r["d"]["timestamp"], r["d"]["text"], r["d"]["sentiment"]) == (r["timestamp"], r["text"], r["sentiment"])


def test_empty_inputs_decode_to_nulls(spark):
    texts = spark.createDataFrame([("",), ("   ",), ("{}",), (None,)], "s string")
    got = [tuple(r) for r in texts.select(decode_post(F.col("s")).alias("p")).select("p.*").collect()]
    assert got == [(None, None, None)] * 4
    values = spark.createDataFrame([(bytearray(b""),), (bytearray(b" "),), (None,)], "v binary")
    got = [tuple(r) for r in values.select(decode_bytes(F.col("v")).alias("p")).select("p.*").collect()]
    assert got == [(None, None, None)] * 3


def test_only_one_complete_object_and_stated_times(spark):
    good = '{"timestamp": "2024-01-01 00:00:02", "text": "t", "sentiment": 0.5}'
    rejected = [good + good, good + "," + good, good + " x}", good.replace('"', "'")]
    no_time = ['{"timestamp": 5, "text": "t"}', '{"timestamp": "2024", "text": "t"}', '{"timestamp": "2024-01-01", "text": "t"}']
    frame = spark.createDataFrame([(line,) for line in [good, *rejected, *no_time]], "line string")
    rows = frame.select(decode_post(F.col("line")).alias("p")).select("p.*").collect()
    assert rows[0].timestamp is not None and rows[0].text == "t"
    assert all(tuple(row) == (None, None, None) for row in rows[1:5])
    assert all(row.timestamp is None and row.text == "t" for row in rows[5:])
