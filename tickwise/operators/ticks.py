"""Stored-tick hygiene: repeated rows, arrival order and lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators import series as S

# Arrival-order bucket width, in seq values, for the lateness scan.
DEFAULT_SEQ_BUCKET = 100_000


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """One row per seq.  Rows sharing a seq are exact copies, so removing
    repeated rows keeps one of each; rows that differ in seq are all kept.
    Spark plans this as a hash aggregation on the row whose partial step
    combines copies before the shuffle, so a large group of copies never
    reaches one task whole."""
    return ticks.distinct()


def tick_order(ticks: DataFrame, by: Sequence[str] = S.DEFAULT_BY) -> DataFrame:
    """Valid, distinct ticks with ``pos``, their 1-based position in event
    order (ts, then seq) within their series."""
    return S.number_series(S.valid_ticks(ticks), by)


def tick_ordinal(ticks: DataFrame, n: int = 14, by: Sequence[str] = S.DEFAULT_BY) -> DataFrame:
    """Event-order position as ``ordinal`` and ``warmup`` = ordinal <= n."""
    return (tick_order(ticks, by)
            .withColumn("ordinal", F.col(S.POS))
            .withColumn("warmup", F.col(S.POS) <= F.lit(n)))


def prior_max_ts(ticks: DataFrame, by: Sequence[str] = S.DEFAULT_BY, arrival: str | Sequence[str] = "seq",
                 seq_bucket: int = DEFAULT_SEQ_BUCKET) -> DataFrame:
    """Distinct ticks with a time, each with ``prior_max_ts``: the greatest
    ts among earlier-arriving ticks (smaller `arrival`) of its series, NULL
    for the first.  `arrival` names one or more columns; the last is a number.

    The running maximum is a prefix scan over arrival order.  It is split the
    same way as positions: a window inside (series, arrival bucket) gives the
    maximum of earlier rows of the bucket, and a small table of per-bucket
    maxima gives the maximum of all earlier buckets.
    """
    by, arrival = list(by), [arrival] if isinstance(arrival, str) else list(arrival)
    present = F.col("ts").isNotNull()
    for c in by:
        present = present & F.col(c).isNotNull()
    # Copies are combined by a partial aggregation before any shuffle.
    bucket = S.value_bucket(arrival[-1], seq_bucket)
    if len(arrival) > 1:
        bucket = F.struct(*arrival[:-1], bucket.alias("_n"))
    rows = distinct_ticks(ticks.filter(present)).withColumn("_abkt", bucket)
    inside = Window.partitionBy(*by, "_abkt").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*by).orderBy("_abkt").rowsBetween(Window.unboundedPreceding, -1)
    bucket_max = (rows.groupBy(*by, "_abkt").agg(F.max("ts").alias("_bmax"))
                      .withColumn("_before_max", F.max("_bmax").over(earlier))
                      .drop("_bmax"))
    return (rows.withColumn("_in_max", F.max("ts").over(inside))
                .join(bucket_max, on=[*by, "_abkt"], how="inner")
                .withColumn("prior_max_ts", F.greatest("_in_max", "_before_max"))
                .drop("_abkt", "_in_max", "_before_max"))


def late_ticks(ticks: DataFrame, by: Sequence[str] = S.DEFAULT_BY, arrival: str = "seq",
               seq_bucket: int = DEFAULT_SEQ_BUCKET) -> DataFrame:
    """Ticks whose ts is earlier than the greatest ts of an earlier-arriving
    tick (smaller `arrival`) of the same series, with ``prior_max_ts`` and
    ``lateness_seconds``."""
    prior = prior_max_ts(ticks, by, arrival, seq_bucket)
    return (prior.filter(F.col("ts") < F.col("prior_max_ts"))
                 .withColumn("lateness_seconds",
                             (F.unix_micros("prior_max_ts") - F.unix_micros("ts")) / F.lit(1e6)))
