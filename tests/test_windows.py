import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from murmur.operators import windows as win
from murmur.operators.baseline import baseline_values, summarize


def t(s):
    h, m, sec = s.split(":")
    whole, _, frac = sec.partition(".")
    return dt.datetime(2024, 1, 1, int(h), int(m), int(whole), int(frac.ljust(6, "0")) if frac else 0)


EDGE_POSTS = [
    (t("00:00:00"), 0.5),
    (t("00:00:10"), 0.1),
    (t("00:00:20"), -0.1),
    (t("00:00:29.999999"), -0.7),
    (t("00:00:30"), 0.1001),
    (t("00:00:45"), None),
    (t("00:01:30"), -0.1001),
    (t("00:01:40"), 0.0),
    (t("00:02:00"), None),
    (None, 0.9),
]


def _posts(spark, rows):
    return spark.createDataFrame([(a, "x", b) for a, b in rows], "timestamp timestamp, text string, sentiment double")


def test_window_and_band_edges(spark):
    got = {r["start"]: r for r in win.rollup(_posts(spark, EDGE_POSTS)).collect()}
    assert sorted(got) == [t("00:00:00"), t("00:00:30"), t("00:01:30"), t("00:02:00")]
    w0 = got[t("00:00:00")]
    assert (w0.min_sentiment, w0.max_sentiment, w0.pos_count, w0.neutral_count, w0.neg_count) == (-0.7, 0.5, 1, 2, 1)
    assert abs(w0.avg_sentiment - (-0.05)) < 1e-12
    w1 = got[t("00:00:30")]
    assert (w1.min_sentiment, w1.avg_sentiment, w1.pos_count, w1.neutral_count, w1.neg_count) == (0.1001, 0.1001, 1, 0, 0)
    w2 = got[t("00:01:30")]
    assert (w2.pos_count, w2.neutral_count, w2.neg_count) == (0, 1, 1)
    w3 = got[t("00:02:00")]
    assert (w3.min_sentiment, w3.avg_sentiment, w3.max_sentiment) == (None, None, None)
    assert (w3.pos_count, w3.neutral_count, w3.neg_count) == (0, 0, 0)


def test_baseline_over_edge_windows(spark):
    stats = baseline_values(summarize(win.rollup(_posts(spark, EDGE_POSTS))))
    assert stats["count"] == {"pos": 4.0, "neutral": 4.0, "neg": 4.0}
    assert stats["mean"] == {"pos": 0.5, "neutral": 0.75, "neg": 0.5}
    assert abs(stats["stddev"]["pos"] - 0.577350) < 1e-6
    assert abs(stats["stddev"]["neutral"] - 0.957427) < 1e-6
    assert stats["min"]["neutral"] == 0.0 and stats["max"]["neutral"] == 2.0


def test_band_counts_sum_to_scored_posts(spark, sf01):
    from murmur.sources.history import posts

    lines = spark.read.parquet(f"{sf01}/post_lines.parquet")
    w = win.rollup(posts(lines), with_scored=True)
    bad = w.where(F.col("pos_count") + F.col("neutral_count") + F.col("neg_count") != F.col("scored"))
    assert bad.count() == 0


def test_rollup_ignores_partitioning(spark, sf01):
    from murmur.sources.history import posts

    lines = spark.read.parquet(f"{sf01}/post_lines.parquet")
    a = win.rollup(posts(lines)).withColumn("avg_sentiment", F.round("avg_sentiment", 9))
    b = win.rollup(posts(lines.repartition(7, "line"))).withColumn("avg_sentiment", F.round("avg_sentiment", 9))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_is_newest_first(spark):
    rows = [(dt.datetime(2024, 1, 1, 0, 0, 30 * i % 60, 0) + dt.timedelta(minutes=i), 0.2) for i in range(80)]
    out = win.latest(win.rollup(_posts(spark, rows)), 50).collect()
    starts = [r["start"] for r in out]
    assert len(starts) == 50 and starts == sorted(starts, reverse=True)


SCORES = st.one_of(st.none(), st.sampled_from([-1.0, -0.1, -0.1001, 0.0, 0.1, 0.1001, 1.0]), st.floats(-1, 1))
OFFSETS = st.integers(min_value=0, max_value=600)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(OFFSETS, SCORES), min_size=1, max_size=60), st.integers(min_value=1, max_value=5))
def test_band_counts_sum_and_ignore_partitioning(spark, posts, parts):
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s), v) for s, v in posts]
    df = _posts(spark, rows)
    a = {r["start"]: r for r in win.rollup(df, with_scored=True).collect()}
    b = {r["start"]: r for r in win.rollup(df.repartition(parts), with_scored=True).collect()}
    assert a.keys() == b.keys()
    for start, r in a.items():
        assert r["pos_count"] + r["neutral_count"] + r["neg_count"] == r["scored"]
        assert (r["pos_count"], r["neutral_count"], r["neg_count"]) == (
            b[start]["pos_count"], b[start]["neutral_count"], b[start]["neg_count"]
        )
        in_window = [v for s, v in rows if start <= s < start + dt.timedelta(seconds=30) and v is not None]
        assert r["scored"] == len(in_window)
        assert r["pos_count"] == sum(v > 0.1 for v in in_window)
        assert r["neg_count"] == sum(v < -0.1 for v in in_window)
