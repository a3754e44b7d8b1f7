"""Correlation of returns between all pairs of symbols.

Sums of products merge, so they are taken for blocks of symbols over stretches of hours
and added up: no task holds all symbols, nor a pair's whole history."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators import series as S
from tickwise.operators.summary import event_order

SYMBOLS_PER_BLOCK = 100
HOURS_PER_STRETCH = 24 * 90
HOUR_MICROS = 3_600_000_000
SUMS = ("n", "x", "y", "xx", "yy", "xy")


def hourly_returns(ticks: DataFrame) -> DataFrame:
    """ln(close / close of the hour before) per symbol and UTC hour; hours without a
    positive close, or after one, have none."""
    hours = (S.valid_ticks(ticks).filter(F.col("close") > 0)
             .groupBy("symbol", F.floor(F.unix_micros("ts") / HOUR_MICROS).alias("hour"))
             .agg(F.max_by("close", event_order()).alias("close")))
    before = hours.select("symbol", (F.col("hour") + 1).alias("hour"), F.col("close").alias("before"))
    return hours.join(before, ["symbol", "hour"]).select("symbol", "hour", F.log(F.col("close") / F.col("before")).alias("ret"))


def _pair_sums(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Sums over common hours for each pair of one symbol on the left and one on the right."""
    hour, hours = pd.factorize(rows["hour"])
    sides = []
    for left in (True, False):
        own = (rows["left"] == left).to_numpy()
        code, names = pd.factorize(rows["symbol"][own], sort=True)
        value, there = np.zeros((len(names), len(hours))), np.zeros((len(names), len(hours)))
        value[code, hour[own]], there[code, hour[own]] = rows["ret"][own], 1.0
        sides.append((names.to_numpy(), value, there))
    (a, x, in_x), (b, y, in_y) = sides
    sums = {"n": in_x @ in_y.T, "x": x @ in_y.T, "y": in_x @ y.T, "xx": x**2 @ in_y.T, "yy": in_x @ (y**2).T, "xy": x @ y.T}
    met = sums["n"] > 0
    if rows["a"].iloc[0] == rows["b"].iloc[0]:      # one block against itself holds every pair twice
        met &= a[:, None] < b[None, :]
    i, k = np.nonzero(met)
    yield pd.DataFrame({"symbol_a": a[i], "symbol_b": b[k], **{name: m[i, k] for name, m in sums.items()}})


def return_correlation(returns: DataFrame, symbols_per_block: int = SYMBOLS_PER_BLOCK,
                       hours_per_stretch: int = HOURS_PER_STRETCH) -> DataFrame:
    """Pearson correlation of every pair of symbols over the hours in which both have a
    return: symbol_a < symbol_b, n_hours and correlation, which is NULL with fewer than two
    hours or if either side never changes in them.  Pairs without a common hour have no row."""
    blocks = max(1, -(-returns.select("symbol").distinct().count() // symbols_per_block))
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    # A symbol stands on the left against its own and later blocks, and on the right
    # against its own and earlier ones.
    sides = F.concat(
        F.transform(F.sequence(own, F.lit(blocks - 1)), lambda b: F.struct(own.alias("a"), b.alias("b"), F.lit(True).alias("left"))),
        F.transform(F.sequence(F.lit(0), own), lambda a: F.struct(a.alias("a"), own.alias("b"), F.lit(False).alias("left"))))
    dealt = returns.withColumn("stretch", F.floor(F.col("hour") / hours_per_stretch)).select(
        "symbol", "hour", "ret", "stretch", F.explode(sides).alias("s")).select("symbol", "hour", "ret", "stretch", "s.*")
    schema = "symbol_a string, symbol_b string, " + ", ".join(f"{c} double" for c in SUMS)
    parts = dealt.groupBy("a", "b", "stretch").applyInPandas(lambda rows: pd.concat(_pair_sums(rows)), schema)
    swap = F.col("symbol_a") > F.col("symbol_b")
    ordered = parts.select(
        F.least("symbol_a", "symbol_b").alias("symbol_a"), F.greatest("symbol_a", "symbol_b").alias("symbol_b"), "n", "xy",
        *[F.when(swap, F.col(q)).otherwise(F.col(p)).alias(p) for p, q in (("x", "y"), ("y", "x"), ("xx", "yy"), ("yy", "xx"))])
    total = ordered.groupBy("symbol_a", "symbol_b").agg(*[F.sum(c).alias(c) for c in SUMS])
    n = F.col("n")
    spread_x, spread_y = n * F.col("xx") - F.col("x") ** 2, n * F.col("yy") - F.col("y") ** 2
    flat = (spread_x <= F.lit(1e-12) * n * F.col("xx")) | (spread_y <= F.lit(1e-12) * n * F.col("yy"))
    value = (n * F.col("xy") - F.col("x") * F.col("y")) / F.sqrt(spread_x * spread_y)
    return total.select("symbol_a", "symbol_b", n.cast("long").alias("n_hours"), F.when((n >= 2) & ~flat, value).alias("correlation"))
