"""Streaming jobs equal their batch definitions, across micro-batches and a
restart from the checkpoint."""

import os
import shutil
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tests.test_indicators import brute_force
from tickwise.operators import ingest as G
from tickwise.sources import tables
from tickwise.streaming import jobs as J

COLS = ("rsi", "bb_mid", "bb_high", "bb_low", "ema_short", "ema_long", "macd", "macd_signal", "macd_hist")


@pytest.fixture(scope="module")
def topic_parts(tmp_path_factory):
    """The sf0.01 topic cut into three files by offset, oldest first."""
    src = pq.read_table(f"{data_dir('sf0.01')}/tick_messages.parquet")
    offsets = src.column("offset").to_pylist()
    cut1, cut2 = sorted(offsets)[len(offsets) // 3], sorted(offsets)[2 * len(offsets) // 3]
    folder = tmp_path_factory.mktemp("topic_parts")
    paths = []
    for i, (lo, hi) in enumerate([(None, cut1), (cut1, cut2), (cut2, None)]):
        keep = [(lo is None or o >= lo) and (hi is None or o < hi) for o in offsets]
        path = folder / f"part{i}.parquet"
        pq.write_table(src.filter(keep), path)
        os.utime(path, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
        paths.append(path)
    return paths


def feed(paths, into):
    os.makedirs(into, exist_ok=True)
    for p in paths:
        shutil.copy2(p, os.path.join(into, os.path.basename(p)))


def expected_indicators(spark):
    typed = G.tick_cast(tables.tick_messages(spark, data_dir("sf0.01"))).filter("is_valid").collect()
    series = defaultdict(list)
    for r in typed:
        series[r.symbol].append(r)
    out = {}
    for rows in series.values():
        rows.sort(key=lambda r: (r.partition, r.seq))
        top, kept = None, []
        for r in rows:
            late = top is not None and r.ts < top
            out[(r.partition, r.seq)] = {"late": late}
            if not late:
                kept.append(r)
                top = r.ts if top is None else max(top, r.ts)
        for r, vals in zip(kept, brute_force([r.close for r in kept], 14, 20, 12, 26, 9)):
            out[(r.partition, r.seq)].update(zip(COLS, vals))
    return out


def test_landing_keeps_the_lowest_offset_of_a_retried_message(spark, scratch):
    def messages(*rows):
        # Made-up messages: (offset, key, close); equal key and close make a retry.
        return spark.createDataFrame(
            [(key, bytearray(f'{{"symbol":"AAA","close":"{close}","timestamp":1704067200.5}}'.encode()), "t", 0, offset, None, 0)
             for offset, key, close in rows],
            "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")

    def landed():
        return sorted(r.seq for r in spark.read.parquet(f"{scratch}/landed").collect())

    land = J.land_each_batch(f"{scratch}/landed")
    key = bytearray(b"AAA")
    land(messages((7, key, 1), (3, key, 1), (4, None, 1), (5, bytearray(), 1)).repartition(3), 0)
    assert landed() == [3, 4, 5]
    second = messages((8, key, 1), (9, None, 1), (10, key, 2), (11, key, 2))
    land(second, 1)
    assert landed() == [3, 4, 5, 10]
    land(second, 1)
    assert landed() == [3, 4, 5, 10]
    land(messages((12, key, 2)), 2)
    land(messages((13, key, "none")), 3)
    assert landed() == [3, 4, 5, 10]


def test_alerts_are_raised_where_a_condition_begins(spark):
    from tickwise.streaming.alerts import alerts_of
    # Made-up indicator rows: close, rsi, histogram; the bands are 5 and 15.
    series = [(10.0, 80.0, 1.0), (10.0, 80.0, 1.0), (10.0, 50.0, 0.0), (16.0, 70.1, 1.0), (16.0, None, -1.0), (4.0, 70.2, -1.0), (15.0, 29.0, -1.0)]
    cols = "partition int, seq long, symbol string, ts timestamp, close double, rsi double, bb_high double, bb_low double, macd_hist double"
    names = ("close", "rsi", "bb_high", "bb_low", "macd_hist")
    rows = []
    for i, (close, rsi, hist) in enumerate(series):
        before = (series[i - 1][0], series[i - 1][1], 15.0, 5.0, series[i - 1][2]) if i else (None,) * 5
        rows.append((0, i, "A", None, close, rsi, 15.0, 5.0, hist, *before))
    got = alerts_of(spark.createDataFrame(rows, cols + "".join(f", prev_{c} double" for c in names))).collect()
    assert sorted((r.seq, r.alert) for r in got) == [
        (3, "above_band"), (3, "bullish"), (3, "overbought"), (4, "bearish"), (5, "below_band"), (5, "overbought"), (6, "oversold")]
