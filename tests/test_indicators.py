"""Indicators against hand-computed series and a brute-force definition."""

import math
import random

import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import by_seq, close_to, series_rows, ticks
from tickwise.operators import indicators as I
from tickwise.operators.ema import ema_halo

# Eight closes, periods RSI 2, bands 2, MACD 2/3/2; expected values worked out by hand.
SHORT_CLOSES = [10, 12, 11, 11, 14, 15, 15, 9]
SHORT_EXPECTED = {
    1: (None, 10, None, None, 10, 10, 0, 0, 0),
    2: (None, 11, 13.828427, 8.171573, 12, 12, 0, 0, 0),
    3: (66.666667, 11, 13, 9, 11.333333, 11, 0.333333, 0.111111, 0.222222),
    4: (66.666667, 11.333333, 12.488034, 10.178633, 11.111111, 11, 0.111111, 0.148148, -0.037037),
    5: (75, 12, 15.464102, 8.535898, 13.037037, 12.5, 0.537037, 0.32716, 0.209877),
    6: (None, 13.333333, 17.496665, 9.170001, 14.345679, 13.75, 0.595679, 0.414609, 0.18107),
    7: (None, 14.666667, 15.821367, 13.511966, 14.781893, 14.375, 0.406893, 0.513203, -0.10631),
    8: (14.285714, 13, 19.928203, 6.071797, 10.927298, 11.6875, -0.760202, 0.08079, -0.840992),
}
COLS = ("rsi", "bb_mid", "bb_high", "bb_low", "ema_short", "ema_long", "macd", "macd_signal", "macd_hist")


def short_frame(spark, shuffle=False):
    rows = series_rows("AAA", SHORT_CLOSES)
    # Another symbol interleaved in time, an exact repeated row, and rows out of order.
    rows += [("BBB", 100 + r[1], r[2], r[3] * 7, 1.0, 1.0, 1.0, r[7] * 7, 1.0) for r in rows]
    rows.append(rows[3])
    if shuffle:
        random.Random(7).shuffle(rows)
    return ticks(spark, rows)


@pytest.mark.parametrize("block_rows", [200_000, 3, 1])
def test_short_series_matches_hand_values(spark, block_rows):
    out = I.indicators(short_frame(spark, shuffle=block_rows == 3), rsi_n=2, bands_n=2, short=2,
                       long=3, signal=2, block_rows=block_rows).filter("symbol = 'AAA'")
    got = by_seq(out, *COLS)
    assert set(got) == set(SHORT_EXPECTED)
    for seq, exp in SHORT_EXPECTED.items():
        for name, g, e in zip(COLS, got[seq], exp):
            assert close_to(g, e), (seq, name, g, e)


def test_equal_ts_breaks_ties_by_seq(spark):
    rows = series_rows("AAA", [10, 12, 11])
    rows[2] = (rows[2][0], rows[2][1], rows[1][2], *rows[2][3:])  # third tick shares the second's ts
    out = by_seq(I.price_delta(ticks(spark, rows)), "price_change")
    assert out == {1: (None,), 2: (2.0,), 3: (-1.0,)}


# close = 100 + (7 i mod 11) for i = 1..40 with the default periods.
LONG_CLOSES = [100 + (7 * i % 11) for i in range(1, 41)]
LONG_EXPECTED = {
    1: (None, 107, None, None, 107, 107, 0, 0, 0),
    2: (0, 105, 110.656854, 99.343146, 103, 103, 0, 0, 0),
    12: (50, 105.166667, 111.595767, 98.737566, 107, 107, 0, 0, 0),
    13: (46.666667, 105, 111.271629, 98.728371, 106.384615, 103, 3.384615, 0.338462, 3.046154),
    16: (46.666667, 105.1875, 111.563235, 98.811765, 106.058226, 102, 4.058226, 0.517976, 3.540251),
    26: (53.846154, 105.142857, 111.632409, 98.653305, 105.624001, 106, -0.375999, 0.238824, -0.614824),
    27: (46.666667, 104.809524, 111.185072, 98.433975, 105.066462, 105.703704, -0.637242, 0.424019,
         -1.061261),
    40: (46.666667, 105.190476, 111.566025, 98.814928, 105.455251, 105.501606, -0.046355, -0.342807,
         0.296452),
}


@pytest.mark.parametrize("block_rows", [200_000, 5])
def test_default_periods_across_warm_up(spark, block_rows):
    out = I.indicators(ticks(spark, series_rows("Z", LONG_CLOSES)), block_rows=block_rows)
    got = by_seq(out, *COLS)
    for seq, exp in LONG_EXPECTED.items():
        for name, g, e in zip(COLS, got[seq], exp):
            assert close_to(g, e), (seq, name, g, e)


def brute_force(closes, rsi_n, bands_n, short, long, signal):
    """The indicator definitions evaluated directly, one position at a time."""
    out = []
    es = el = None
    macds = []
    for i, x in enumerate(closes):
        lo = max(0, i - rsi_n)
        gains = [max(closes[j] - closes[j - 1], 0.0) if j > 0 else 0.0 for j in range(lo, i + 1)]
        losses = [max(closes[j - 1] - closes[j], 0.0) if j > 0 else 0.0 for j in range(lo, i + 1)]
        g, lv = sum(gains) / len(gains), sum(losses) / len(losses)
        rsi = None if lv == 0 else 100 - 100 / (1 + g / lv)
        frame = closes[max(0, i - bands_n): i + 1]
        mid = sum(frame) / len(frame)
        sd = None if len(frame) < 2 else math.sqrt(sum((v - mid) ** 2 for v in frame) / (len(frame) - 1))
        es = x if i + 1 <= short else 2 / (short + 1) * x + (1 - 2 / (short + 1)) * es
        el = x if i + 1 <= long else 2 / (long + 1) * x + (1 - 2 / (long + 1)) * el
        macds.append(es - el)
        sig_frame = macds[max(0, i - signal): i + 1]
        sig = sum(sig_frame) / len(sig_frame)
        out.append((rsi, mid, None if sd is None else mid + 2 * sd, None if sd is None else mid - 2 * sd,
                    es, el, es - el, sig, es - el - sig))
    return out


@settings(max_examples=6, deadline=None)
@given(closes=st.lists(st.integers(min_value=1, max_value=50), min_size=1, max_size=60),
       block_rows=st.integers(min_value=1, max_value=40))
def test_blocked_indicators_equal_brute_force(spark, closes, block_rows):
    out = I.indicators(ticks(spark, series_rows("S", closes)), rsi_n=3, bands_n=4, short=3, long=5,
                       signal=2, block_rows=block_rows)
    got = by_seq(out, *COLS)
    for i, exp in enumerate(brute_force([float(c) for c in closes], 3, 4, 3, 5, 2), 1):
        for name, g, e in zip(COLS, got[i], exp):
            assert close_to(g, e, 1e-9), (i, name, g, e)


def test_invalid_rows_take_no_position_and_get_null_ema(spark):
    rows = series_rows("A", [10, None, 12, float("nan"), 11, float("inf"), 13])
    rows.append(("A", 99, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0))  # no event time
    out = I.ema(ticks(spark, rows), n=2)
    got = by_seq(out, "ema", "pos")
    assert got[2] == (None, None) and got[4] == (None, None) and got[6] == (None, None)
    assert 99 not in got
    assert [got[s][1] for s in (1, 3, 5, 7)] == [1, 2, 3, 4]
    # e = x for positions <= 2, then a = 2/3
    assert close_to(got[5][0], 2 / 3 * 11 + 1 / 3 * 12)


def test_halo_bounds_seed_error_below_double_precision():
    for n in (1, 2, 9, 12, 26, 200):
        a = 2 / (n + 1)
        assert (1 - a) ** ema_halo(n) <= 2 ** -64 or ema_halo(n) >= n


def test_laws_on_stored_ticks(spark, sf001):
    out = I.indicators(sf001).collect()
    for r in out:
        assert r.rsi is None or 0 <= r.rsi <= 100
        if r.bb_high is not None:
            assert r.bb_low <= r.bb_mid + 1e-9 and r.bb_mid <= r.bb_high + 1e-9
        assert close_to(r.macd_hist + r.macd_signal, r.macd, 1e-9)


def test_block_size_does_not_change_stored_results(spark, sf001):
    cols = ("rsi", "bb_high", "bb_low", "ema_short", "ema_long", "macd_signal")
    whole = by_seq(I.indicators(sf001), *cols)
    blocked = by_seq(I.indicators(sf001, block_rows=37), *cols)
    assert whole.keys() == blocked.keys()
    for seq in whole:
        assert all(close_to(a, b, 1e-9) for a, b in zip(whole[seq], blocked[seq])), seq


def test_results_ignore_order_partitions_and_arrow_batches(spark, sf001):
    cols = ("rsi", "bb_high", "ema_short", "ema_long", "macd_signal")
    base = by_seq(I.indicators(sf001), *cols)
    shuffled = sf001.repartition(7).orderBy(F.rand(3))
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                           "spark.sql.execution.arrow.maxRecordsPerBatch")}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        other = by_seq(I.indicators(shuffled, block_rows=50), *cols)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert base.keys() == other.keys()
    for seq in base:
        assert all(close_to(a, b, 1e-9) for a, b in zip(base[seq], other[seq])), seq


def test_other_symbols_do_not_change_a_series(spark):
    alone = by_seq(I.indicators(ticks(spark, series_rows("A", LONG_CLOSES))), *COLS)
    rows = series_rows("A", LONG_CLOSES) + series_rows("B", list(reversed(LONG_CLOSES)), seq0=1000)
    mixed = by_seq(I.indicators(ticks(spark, rows)).filter("symbol = 'A'"), *COLS)
    assert alone.keys() == mixed.keys()
    assert all(all(close_to(a, b, 1e-12) for a, b in zip(alone[k], mixed[k])) for k in alone)


def test_single_series_over_all_symbols(spark):
    # Two symbols interleaved in time, read as one series when `by` is empty.
    a = series_rows("A", [10, 12, 11, 14, 13, 15], step_seconds=2)
    b = [("B", 100 + r[1], r[2].replace(microsecond=500), r[3] + 1, 1.0, 1.0, 1.0, r[7] + 1, 1.0) for r in a]
    rows = a + b
    merged = sorted(rows, key=lambda r: (r[2], r[1]))
    out = by_seq(I.indicators(ticks(spark, rows), rsi_n=3, bands_n=4, short=3, long=5, signal=2, by=(),
                              block_rows=3), *COLS)
    for r, exp in zip(merged, brute_force([r[7] for r in merged], 3, 4, 3, 5, 2)):
        assert all(close_to(g, e, 1e-9) for g, e in zip(out[r[1]], exp)), r[1]


def test_numbering_methods_agree(spark, sf001):
    from tickwise.operators import series as S
    valid = S.valid_ticks(sf001)
    by_sort = {r.seq: r.pos for r in S.number_series(valid, method="sort").collect()}
    by_buckets = {r.seq: r.pos for r in S.number_series(valid, method="buckets").collect()}
    tiny = {r.seq: r.pos for r in S.number_series(valid, bucket=S.time_bucket("ts", 1.0),
                                                   method="buckets").collect()}
    assert by_sort == by_buckets == tiny


def test_passed_columns_and_far_off_times_stay_as_they_are(spark):
    when = "timestamp'2300-01-01 00:00:00'"
    rows = spark.range(1, 41).selectExpr(
        "'A' symbol", "id seq", f"{when} + make_interval(0, 0, 0, 0, 0, 0, id) ts", "double(id) close",
        "if(id % 2 = 0, double('NaN'), null) volume")
    got = I.indicators(rows).selectExpr("seq", "year(ts) y", "isnan(volume) nan", "volume is null missing", "macd").collect()
    assert len(got) == 40
    for r in got:
        assert (r.y, r.nan, r.missing) == (2300, r.seq % 2 == 0, r.seq % 2 == 1) and r.macd is not None
