"""Mixing sources to target weights by systematic sampling.

A document's expected copies are its source's target size over the source's size.
Walking a source's documents, a running sum of expected copies starts at one random
offset, and a document is emitted once for every whole number that the sum passes.
Documents are walked by size, so the words taken differ from the target by about
one document at most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import saved, small_side, stored, words

UNIT = 1 << 20          # expected copies are counted in these parts of one
MAX_REPEATS = 3


def cycling_weights(n: int = 3) -> Column:
    """Weights 1 to n, repeating, for sources in code point order, null last."""
    return (F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(n)) + 1)


def source_targets(sizes: DataFrame, weight: Column, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets for a table of one row per source (source, source_size).

    Sources share the sum of all sizes by weight, but none gets more than
    `max_repeats` times its size; what it cannot use goes to the others by
    weight.  So a target is the lower of that limit and weight * level, where
    the level follows from the sources taken in order of limit per weight.
    """
    ranked = sizes.withColumn("weight", weight.cast("double")).withColumn(
        "limit", F.col("source_size").cast("double") * max_repeats)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    past, all_ = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    ranked = (ranked.withColumn("level", (
        F.sum("source_size").over(all_) - F.coalesce(F.sum("limit").over(past), F.lit(0.0)))
        / (F.sum("weight").over(all_) - F.coalesce(F.sum("weight").over(past), F.lit(0.0))))
        .withColumn("nth", F.row_number().over(order)))
    level = F.min_by(F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level")),
                     F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("nth"))).over(all_)
    return (ranked.withColumn("target", F.least("limit", F.col("weight") * F.coalesce(level, F.lit(float("inf")))))
            .select("source", "source_size", "weight", "target"))


def _positions(rows: DataFrame) -> DataFrame:
    """Add `nth`, each row's place from 0 in its source, by size, id hash and text hash.

    A global sort deals even one huge source over many tasks; a row's place is
    its place in its partition plus what earlier partitions hold of its source.
    """
    order = ["source", "size", "tie", "text_tie"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ordered = stored(ordered) if "doc" in rows.columns else saved(ordered)
    part = F.shiftright("at", 33)
    before = F.coalesce(F.sum("n").over(Window.partitionBy("source").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    runs = saved(ordered.groupBy("source", part.alias("part")).agg(
        F.count("*").alias("n"), F.min("at").alias("first"))
        .select(F.col("source").alias("s"), "part", (before - F.col("first")).alias("shift")))
    return (ordered.join(small_side(runs), (part == F.col("part")) & F.col("source").eqNullSafe(F.col("s")))
            .withColumn("nth", F.col("at") + F.col("shift")).drop("s", "part", "shift", "at"))


def mix(docs: DataFrame, weight: Column | None = None, seed: int = 17, text: str = "text",
        ident: str = "doc_id", source: str = "source", max_repeats: int = MAX_REPEATS,
        whole: bool = False) -> DataFrame:
    """How often the mix takes each document: columns id, source, size (words),
    source_size, target (of the source) and copies; if `whole`, also doc (the input row).

    `weight` is a column expression over one row per source; by default weights
    1, 2, 3 repeat.  Null sources form one source, null texts have size 0, and a
    source without words has target 0 and is not taken.  Equal input gives equal
    output, however it is partitioned.
    """
    doc = [F.struct("*").alias("doc")] if whole else []
    rows = docs.select(*doc, F.col(ident).alias("id"), F.col(source).cast("string").alias("source"),
                       F.size(words(F.col(text))).cast("long").alias("size"),
                       F.xxhash64(F.col(ident), F.lit(seed)).alias("tie"),
                       F.xxhash64(F.col(text), F.lit(seed)).alias("text_tie"))
    rows = _positions(rows)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes, weight if weight is not None else cycling_weights(), max_repeats)
                    .withColumnRenamed("source", "s"))
    joined = rows.join(small_side(targets), F.col("source").eqNullSafe(F.col("s")))
    # Whole-number arithmetic, so that no rounding adds or loses a copy.
    rate = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * UNIT)).otherwise(F.lit(0))
    start = F.pmod(F.xxhash64("source", F.lit(seed + 1)), F.lit(UNIT))

    def passed(nth: Column) -> Column:
        return F.shiftright(start + rate * nth, UNIT.bit_length() - 1)

    copies = passed(F.col("nth") + 1) - passed(F.col("nth"))
    return joined.select(*["doc"] * whole, "id", "source", "size", "source_size", "target", copies.alias("copies"))


def take(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: every row of a `whole` mix as often as its copies say.

    Each row brings its own count, so ids may be null or repeated."""
    times = F.sequence(F.lit(1), F.col("copies").cast("int"))
    return mixed.where("copies > 0").select("doc", F.explode(times)).select("doc.*")
