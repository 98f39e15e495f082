"""Window sums on disk, and the recovery of records that a live job missed."""

import pytest

from murmur.plans import live, live_sql
from murmur.schemas import MESSAGE
from murmur.streaming.recovery import Recovery, absent_offsets, offsets_between, without
from murmur.streaming.sums import WindowSums, series
from tests.reference import compare
from tests.test_streaming import LATE_FILES, _counts, at, land, message

RANGES = "partition int, first long, end long"


def test_sums_equal_the_series_that_keeps_state(spark, sf01, data_root):
    for root in (sf01, f"{data_root}/odd"):
        compare(live.live_window_sums(spark, root), root, live_sql.LIVE_ROLLUP_SQL, ordered_by="start")


def test_late_posts_revise_old_windows(spark, scratch_dir):
    land(spark, f"{scratch_dir}/messages.parquet", LATE_FILES)
    rows = live.live_window_sums(spark, scratch_dir, max_files_per_trigger=1).collect()
    assert _counts(rows) == {at(0): 4, at(30): 1, at(60): 2, at(90): 1}


def test_merged_and_replayed_triggers_count_once(spark, scratch_dir):
    sink = WindowSums(f"{scratch_dir}/sums", merge_every=2)
    for number, records in enumerate(LATE_FILES):
        batch = spark.createDataFrame(records, MESSAGE)
        sink(batch, number)
        sink(batch, number)
    assert _counts(series(sink.sums(spark)).collect()) == {at(0): 4, at(30): 1, at(60): 2, at(90): 1}


def test_ranges_left_to_count():
    wanted = [(0, 10, 20), (1, 0, 5)]
    assert without(wanted, []) == wanted
    assert without(wanted, [(0, 12, 14), (0, 13, 16), (0, 19, 30), (1, 0, 5)]) == [(0, 10, 12), (0, 16, 19)]
    assert without(wanted, [(0, 0, 11), (2, 0, 99), (0, 25, 30)]) == [(0, 11, 20), (1, 0, 5)]


@pytest.mark.parametrize("bucket", [3, 100_000])
def test_absent_offsets(monkeypatch, spark, bucket):
    monkeypatch.setattr("murmur.streaming.recovery.BUCKET", bucket)
    held = {0: [3, 4, 7, 7, 15], 1: []}
    records = spark.createDataFrame([(p, o) for p, offsets in held.items() for o in offsets], "partition int, offset long")
    ranges = [(0, 2, 8), (0, 8, 20), (1, 5, 7)]
    found = {o for p, first, end in absent_offsets(records, spark.createDataFrame(ranges, RANGES)).collect() for o in [(p, n) for n in range(first, end)]}
    assert found == {(p, n) for p, first, end in ranges for n in range(first, end) if n not in held[p]}


def outage(spark, folder):
    """Two partitions; the live job has counted what was published before second 100 and from 200 on."""
    early = [message(0, 5), message(1, 40), message(0, 10, partition=1)]
    missed = [message(2, 110), message(4, 12, arrival=at(150)), message(1, 130, partition=1)]
    late = [message(5, 210)]
    land(spark, f"{folder}/tables/messages.parquet", [early + missed + late])
    WindowSums(f"{folder}/run/live/first")(spark.createDataFrame(early, MESSAGE), 0)
    WindowSums(f"{folder}/run/live/second")(spark.createDataFrame(late, MESSAGE), 0)
    return f"{folder}/tables", f"{folder}/run"


def test_missed_records_are_counted_once(spark, scratch_dir):
    root, run = outage(spark, scratch_dir)
    # The second recovery repeats the first, the third asks for a longer time.
    for since in (100, 100, 90):
        rows = live.recover_missed_messages(spark, root, at(since), at(200), run).collect()
        assert {r["start"]: (r["missed_posts"], r["pos_before"], r["pos_count"]) for r in rows} == {
            at(0): (1, 2, 3),
            at(90): (1, 0, 1),
            at(120): (1, 0, 1),
        }
    assert [tuple(r) for r in live.missed_offsets_lost(spark, run).collect()] == [(0, 3, 4)]


def test_a_stopped_recovery_is_finished(spark, scratch_dir):
    root, run = outage(spark, scratch_dir)
    records = spark.read.schema(MESSAGE).parquet(f"{root}/messages.parquet")

    def broken(ranges):
        raise OSError("the topic can't be reached")

    with pytest.raises(OSError):
        Recovery(run, broken).recover(offsets_between(records, at(100), at(200)))
    rows = live.recover_missed_messages(spark, root, at(100), at(200), run).collect()
    assert sum(r["missed_posts"] for r in rows) == 3


def test_nothing_missed(spark, scratch_dir):
    root, run = outage(spark, scratch_dir)
    assert live.recover_missed_messages(spark, root, at(900), at(999), run).collect() == []
