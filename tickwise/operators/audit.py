"""Checking posted records against the stored ticks that they name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.core import finite_or_null

SNAPSHOT = ("price", "open", "high", "low", "close", "volume")
FIELDS = {"indicator": SNAPSHOT + ("rsi", "bb_high", "bb_low", "bb_mid", "macd", "macd_signal", "macd_hist"),
          "forecast": SNAPSHOT + ("predicted_price",)}
TOLERANCE = 1e-6


def _long(rows: DataFrame, kind: str, value: str, *keep: str) -> DataFrame:
    each = F.array(*[F.struct(F.lit(c).alias("field"), finite_or_null(c).alias(value)) for c in FIELDS[kind]])
    return rows.select(*keep, F.explode(each).alias("f")).select(*keep, "f.*").withColumn("kind", F.lit(kind))


def compare_records(posts: DataFrame, recomputed: dict[str, DataFrame]) -> DataFrame:
    """One row per post and field: posted and recomputed value and a status.

    `recomputed` holds the true records of each kind by seq.  Status is 'unmatched' if no
    record has the post's seq, 'match' if both values are missing or differ by at most
    TOLERANCE of the larger, else 'mismatch'."""
    out = None
    for kind, records in recomputed.items():
        own = posts.filter(F.col("kind") == kind)
        posted = _long(own, kind, "posted", "record_id", "seq", "symbol")
        true = _long(records.join(own.select("seq").distinct(), "seq", "left_semi"), kind, "recomputed", "seq").drop("kind")
        rows = posted.join(true.withColumn("found", F.lit(True)), ["seq", "field"], "left")
        out = rows if out is None else out.unionByName(rows)
    a, b = F.col("posted"), F.col("recomputed")
    same = (a.isNull() & b.isNull()) | F.coalesce(F.abs(a - b) <= F.lit(TOLERANCE) * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    status = F.when(F.col("found").isNull(), "unmatched").when(same, "match").otherwise("mismatch")
    return out.select("record_id", "field", "kind", "seq", "symbol", "posted", "recomputed", status.alias("status"))
