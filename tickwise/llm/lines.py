"""Boilerplate lines: lines that stand on many sites are removed from the texts.

Each line hash gets a HyperLogLog sketch of its sites; sketches merge in the
aggregation, so a line on every page of the web costs one small buffer per task.
Only lines whose estimate is near the threshold are counted exactly.

An article that many sites copied stands on many sites too.  So lines are counted
twice, the second time with all copies of a document as one site."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.common import BLANKS, saved, small_side

MIN_SITES = 10
SKETCH_BITS = 9         # 2^9 registers: a standard error of 4.6 %
COPY_SHARE = 0.8        # of a text in widespread lines, at which it counts as a copy
MAX_LINES = 4_000_000   # line hashes sent to every task, 32 MB


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines that stand on at least `min_sites` sites, from a table
    of `line` (hash) and `site` with a row per occurrence."""
    error = 3 * 1.04 / math.sqrt(1 << SKETCH_BITS)
    sites = saved(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") >= math.floor(min_sites * (1 - error))))
    sure = F.col("sites") > math.ceil(min_sites * (1 + error))
    near = small_side(sites.where(~sure).select("line"))
    exact = lines.join(near, "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("n")).where(
        F.col("n") >= min_sites)
    return saved(sites.where(sure).select("line").unionByName(exact.select("line")))


def _with_places(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Add `at`, the places from 0 of those `hashes` that are in the saved table `known`.

    Up to MAX_LINES known lines are looked up where the texts are.  More are joined with
    the hashes, which travel without the texts but for the last join."""
    if known.limit(MAX_LINES + 1).count() > MAX_LINES:
        key = F.xxhash64("hashes")
        found = (rows.select(key.alias("key"), "hashes").distinct().select("key", F.posexplode("hashes").alias("place", "line"))
                 .join(known, "line").groupBy("key").agg(F.collect_list("place").alias("at")))
        return rows.withColumn("key", key).join(saved(found), "key", "left").withColumn(
            "at", F.coalesce("at", F.array().cast("array<int>"))).drop("key")
    lines = np.sort(known.toPandas()["line"].to_numpy(np.int64))
    shared = rows.sparkSession.sparkContext.broadcast(np.append(lines, np.iinfo(np.int64).max))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def places(hashes: pa.Array) -> pa.Array:
        size = pc.fill_null(pc.list_value_length(hashes), 0).to_numpy()
        values = hashes.flatten()
        there = values.is_valid().to_numpy(zero_copy_only=False)
        values = pc.fill_null(values, 0).to_numpy()
        hit = there & (shared.value[np.searchsorted(shared.value, values)] == values)
        row = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(values)) - (np.cumsum(size) - size)[row]
        ends = np.concatenate([[0], np.cumsum(np.bincount(row[hit], minlength=len(size)))])
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(place[hit].astype(np.int32)))

    # Else Spark runs it once more for a filter on `at`, in a second Python worker for each task.
    return rows.withColumn("at", places.asNondeterministic()("hashes"))


def _line_hashes(text: Column) -> Column:
    """A hash of each line without the white space around it; null for lines without a word."""
    inner = lambda x: F.btrim(x, F.lit(BLANKS))
    return F.transform(F.split(text, "\n"), lambda x: F.when(inner(x) != "", F.xxhash64(inner(x))))


def boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, text: str = "text", site: str = "source") -> DataFrame:
    """Hashes of all lines on at least `min_sites` sites, where the copies of a document are one.

    A text is taken for a copy if at least COPY_SHARE of it lies in widespread lines.  Copies
    hold the same such lines, so the one with the least hash names their common site."""
    rows = docs.select(F.coalesce(F.col(site).cast("string"), F.lit("\0")).alias("site"), F.col(text).alias("text"),
                       _line_hashes(F.col(text)).alias("hashes"))
    each = rows.select("site", F.explode("hashes").alias("line")).where("line IS NOT NULL")
    wide = spread_lines(each, min_sites)
    found = _with_places(rows, wide).where(F.size("at") > 0)
    line_size = F.aggregate("at", F.lit(0), lambda total, i: total + F.char_length(F.get(F.split("text", "\n"), i)))
    held = F.transform("at", lambda i: F.get("hashes", i))
    found = found.select(F.when(line_size >= COPY_SHARE * F.char_length("text"), F.concat(F.lit("copy "), F.array_min(held).cast("string")))
                         .otherwise(F.col("site")).alias("site"), held.alias("held"))
    return spread_lines(saved(found).select("site", F.explode("held").alias("line")), min_sites)


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, text: str = "text", site: str = "source") -> DataFrame:
    """All documents without their boilerplate lines: doc (the input row), text (the
    lines that stay), n_lines and n_removed.

    Lines are compared without the white space around them; lines without a word are
    never boilerplate.  Null sites count as one site, null texts stay null.  A document
    that many sites copied keeps its own lines, and loses those that stand elsewhere too;
    the copies themselves are left for document deduplication.
    """
    known = boilerplate(docs, min_sites, text, site)
    rows = docs.select(F.struct("*").alias("doc")).withColumn("hashes", _line_hashes(F.col("doc").getField(text)))
    lines = F.split(F.col("doc").getField(text), "\n")
    kept = F.filter(lines, lambda x, i: ~F.array_contains("at", i))
    return _with_places(rows, known).select(
        "doc", F.when(F.size("at") == 0, F.col("doc").getField(text)).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.size("at").alias("n_removed"))
