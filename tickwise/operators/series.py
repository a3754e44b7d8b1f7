"""Per-series positions and halo blocks.

Every indicator looks at a series (by default one symbol) in (ts, seq) order.
A plain ``Window.partitionBy("symbol")`` would send a whole symbol to one task,
and one symbol may hold a large share of all ticks.  Instead:

1. **Numbering.**  Exact copies of a ``seq`` are dropped first, by an
   aggregation that combines copies before its shuffle.  By default
   (``method="sort"``) the rows are then sorted globally by (series, ts,
   seq): Spark range-partitions them from a sample, so any dense stretch,
   a burst or a run of equal times, is split over many tasks.  Each row gets
   an id from its sorted partition and index, the result is checkpointed so
   the ids are fixed, and a small table of per-(series, partition) counts
   gives each row's offset; ``pos`` = offset + index.  ``method="buckets"``
   is a lazy alternative without the checkpoint: rows are ranked inside
   time buckets sized from the densest series, and per-bucket counts give
   the offsets; it assumes no single bucket holds an outsized burst.
2. **Blocks.**  Rows are grouped into blocks of ``block_rows`` consecutive
   positions.  Each block also receives copies of the ``halo`` rows just
   before it, so trailing frames and recursions can be evaluated block by
   block, in parallel, with bounded memory.  Only a block's own rows are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwise.functions.core import is_finite
from tickwise.session import work_dir

DEFAULT_BY = ("symbol",)
DEFAULT_ORDER = ("ts", "seq")
# Rows the densest series should put in one numbering bucket (on average).
DEFAULT_BUCKET_ROWS = 50_000
# Rows per evaluation block; a block plus its halo is the most one group holds.
DEFAULT_BLOCK_ROWS = 200_000

POS = "pos"
_BUCKET, _RANK, _BEFORE, _COUNT = "_bucket", "_rank", "_before", "_count"
BLOCK, OWN = "_blk", "_own"


def valid_ticks(ticks: DataFrame, value: str = "close") -> DataFrame:
    """Ticks indicators can use: symbol and ts present and a finite value."""
    return ticks.filter(F.col("symbol").isNotNull() & F.col("ts").isNotNull() & is_finite(value))


def time_bucket(ts: str = "ts", seconds: float = 60.0) -> Column:
    """Fixed-width time buckets of `seconds`."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(float(seconds) * 1_000_000))


def density_bucket(df: DataFrame, by: Sequence[str] = DEFAULT_BY, ts: str = "ts",
                   rows: int = DEFAULT_BUCKET_ROWS) -> Column:
    """Time buckets sized from the data: the width is the time span times
    `rows` over the tick count of the densest series, so that series puts
    about `rows` ticks in a bucket however dense the data grows.  The width
    is an uncorrelated scalar subquery (one small aggregation, run once)."""
    micros = F.unix_micros(F.col(ts))
    per_series = (df.filter(F.col(ts).isNotNull())
                    .groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.min(micros).alias("_lo"),
                                      F.max(micros).alias("_hi")))
    span = F.max("_hi") - F.min("_lo") + F.lit(1)
    width = per_series.select(
        F.greatest(F.lit(1.0), F.ceil(span.cast("double") * F.lit(float(rows)) / F.max("_n")).cast("double"))
    ).scalar()
    return F.floor(micros / width)


def value_bucket(column: str, width: int) -> Column:
    return F.floor(F.col(column) / F.lit(width))


# Per-(series, partition) counts up to this many rows, a few MB, are broadcast.
BROADCAST_ROWS = 100_000
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def sorted_positions(uniq: DataFrame, by: Sequence[str], order: Sequence[str]) -> tuple[DataFrame, int]:
    """``pos`` from a global sort, see the module notes (``method="sort"``), and
    the number of rows."""
    work_dir(uniq.sparkSession)  # a checkpoint folder must exist
    ids = uniq.orderBy(*by, *order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint()
    ids = (ids.withColumn("_part", F.shiftright("_rid", _ROW_BITS))
              .withColumn("_idx", F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (ids.groupBy(*by, "_part").agg(F.count(F.lit(1)).alias(_COUNT), F.min("_idx").alias("_first"))
                 .withColumn(_BEFORE, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)))
                 .checkpoint())
    # The planner's estimate of this small table can exceed its broadcast limit,
    # and all ticks would be shuffled for the join; its true size decides instead.
    size, rows = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum(_COUNT), F.lit(0))).first()
    counts = F.broadcast(counts.drop(_COUNT)) if size <= BROADCAST_ROWS else counts.drop(_COUNT)
    positions = (ids.join(counts, on=[*by, "_part"], how="inner")
                    .withColumn(POS, (F.col(_BEFORE) + F.col("_idx") - F.col("_first") + 1).cast("long"))
                    .drop("_rid", "_part", "_idx", "_first", _BEFORE))
    return positions, rows


def number_series(df: DataFrame, by: Sequence[str] = DEFAULT_BY,
                  order: Sequence[str] = DEFAULT_ORDER, bucket: Column | None = None,
                  key: str = "seq", method: str = "sort") -> DataFrame:
    """Add ``pos``, the 1-based position of each row in its series in `order`.

    Rows repeating a `key` are exact copies (identical rows) and are kept
    once.  Copies are removed by a hash aggregation whose partial step runs
    before the shuffle, so even a huge group of copies shrinks to one row per
    task before it moves.
    The last order column must make the order total within a series.
    ``method="sort"`` (default) numbers through a checkpointed global sort;
    ``method="buckets"`` stays lazy, ranking within time buckets, where
    `bucket` must be a coarse, non-decreasing function of the order (default:
    ``density_bucket`` of the first order column, a timestamp).
    """
    by, order = list(by), list(order)
    # Copies are identical rows: a hash aggregation on the whole row removes them.
    uniq = df.distinct()
    if method == "sort":
        return sorted_positions(uniq, by, order)[0]
    if method != "buckets":
        raise ValueError("method must be 'sort' or 'buckets'")
    if bucket is None:
        # Only a density estimate: copies may count, so no de-duplication here.
        bucket = density_bucket(df, by, order[0])
    bucketed = uniq.withColumn(_BUCKET, bucket)
    ranked = bucketed.withColumn(_RANK, F.row_number().over(Window.partitionBy(*by, _BUCKET).orderBy(*order)))
    earlier = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (bucketed.groupBy(*by, _BUCKET).agg(F.count(F.lit(1)).alias(_COUNT))
                       .withColumn(_BEFORE, F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)))
                       .drop(_COUNT))
    return (ranked.join(offsets, on=[*by, _BUCKET], how="inner")
                  .withColumn(POS, (F.col(_BEFORE) + F.col(_RANK)).cast("long"))
                  .drop(_BUCKET, _RANK, _BEFORE))


def block_of(block_rows: int = DEFAULT_BLOCK_ROWS) -> Column:
    """The block that a numbered row belongs to."""
    return F.floor((F.col(POS) - 1) / F.lit(block_rows))


def with_blocks(numbered: DataFrame, halo: int, block_rows: int = DEFAULT_BLOCK_ROWS,
                by: Sequence[str] = DEFAULT_BY, rows: int = 0, only: DataFrame | None = None) -> DataFrame:
    """Assign each row to its block and copy it into the following blocks
    whose halo (the `halo` positions before the block) contains it.
    ``_own`` marks the copy that belongs to the row's own block.  `only`, a table of
    series and ``_blk``, drops all other blocks before anything is moved.

    The rows are hash partitioned by (series, block) into one part per block
    that `rows` fill, and at least ``spark.sql.shuffle.partitions``.  The count is set explicitly
    because the work per block (window frames and the pandas EMA scan) is
    CPU-bound: adaptive coalescing, which sizes partitions by bytes, would
    merge small inputs into one Python task."""
    if block_rows < 1 or halo < 0:
        raise ValueError("block_rows must be positive and halo non-negative")
    p = F.col(POS) - 1
    first = block_of(block_rows)
    last = F.floor((p + F.lit(halo)) / F.lit(block_rows))
    parts = max(int(numbered.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // block_rows + 1)
    blocked = (numbered.withColumn("_first_blk", first)
                       .withColumn(BLOCK, F.explode(F.sequence(first, last)))
                       .withColumn(OWN, F.col(BLOCK) == F.col("_first_blk"))
                       .drop("_first_blk"))
    if only is not None:
        blocked = blocked.join(only, [*by, BLOCK], "left_semi")
    return blocked.repartition(parts, *by, BLOCK)


def block_window(by: Sequence[str] = DEFAULT_BY) -> WindowSpec:
    """Window over one block (with its halo) in series order."""
    return Window.partitionBy(*by, BLOCK).orderBy(POS)


def own_rows(blocked: DataFrame) -> DataFrame:
    """Keep each row once, from its own block, and drop the block columns."""
    return blocked.filter(F.col(OWN)).drop(BLOCK, OWN)


def prepare(ticks: DataFrame, halo: int, by: Sequence[str] = DEFAULT_BY,
            order: Sequence[str] = DEFAULT_ORDER, block_rows: int = DEFAULT_BLOCK_ROWS,
            bucket: Column | None = None, method: str | None = None) -> DataFrame:
    """Number valid ticks and split them into halo blocks.  The numbering
    method defaults to "sort", or "buckets" when a `bucket` is given."""
    method = method or ("buckets" if bucket is not None else "sort")
    if method == "sort":
        numbered, rows = sorted_positions(ticks.distinct(), list(by), list(order))
    else:
        numbered, rows = number_series(ticks, by, order, bucket, method=method), 0
    return with_blocks(numbered, halo, block_rows, by, rows)
