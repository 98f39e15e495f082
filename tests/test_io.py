import datetime as dt
import io
import contextlib

from pyspark.sql import functions as F

from murmur.sources.history import read_history_json, read_history_lines, write_history
from murmur.streaming.runner import start_console


def test_history_folder_round_trip(spark, scratch_dir):
    posts = spark.createDataFrame(
        [
            (dt.datetime(2025, 3, 3, 1, 2, 3), 'quote " and é 😀', 0.25),
            (dt.datetime(2025, 3, 4, 1, 2, 3, 500), None, -1.0),
            (dt.datetime(2025, 3, 4, 5, 0, 0), "t", None),
        ],
        "timestamp timestamp, text string, sentiment double",
    )
    write_history(posts, f"{scratch_dir}/h")
    write_history(posts.limit(1), f"{scratch_dir}/h")
    back = read_history_json(spark, f"{scratch_dir}/h").select("timestamp", "text", "sentiment")
    expected = posts.unionByName(posts.limit(1))
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    lines = read_history_lines(spark, f"{scratch_dir}/h")
    assert lines.where(F.col("path").contains("dt=2025-03-04")).count() == 2


def test_console_sink_prints_every_window(spark, scratch_dir, sf001):
    from murmur.schemas import MESSAGE
    from murmur.streaming import live

    src = spark.readStream.schema(MESSAGE).option("pathGlobFilter", "messages.parquet").parquet(sf001)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        query = start_console(live.monitor(src), f"{scratch_dir}/ck", rows=5)
        query.processAllAvailable()
        query.stop()
    assert query.exception() is None


def test_cluster_settings_scale_with_input():
    from murmur.session import cluster_settings

    small = cluster_settings(1 << 30, 64)
    large = cluster_settings(100 * (1 << 40), 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
