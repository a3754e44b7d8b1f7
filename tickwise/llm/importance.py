"""Importance resampling: draw the documents that look most like a target corpus.

Word runs are hashed into buckets.  A bucket gains by how much more often the target
holds it than the documents do, and a document weighs the sum over its runs.  Random
noise on top of the weights makes the highest scores a sample without replacement.
The lowest score drawn is found by distributed quickselect, so only the documents
that are drawn get sorted."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import saved
from tickwise.llm.tokens import split_words, text_groups
from tickwise.operators.series import sorted_positions

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
PIVOTS = 15
# A byte of a word in lower case, a space for any other: words are letters, digits and
# all characters beyond ASCII.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def run_buckets(texts: pa.StringArray, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text of every run of 1 to `longest` words, and the number
    of words in each text."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(_WORD_BYTES))
    words, n_words = split_words(pa.StringArray.from_buffers(len(texts), offsets, plain, None, 0, texts.offset))
    text = np.repeat(np.arange(len(texts)), n_words)
    buckets, owners, run = [], [], words
    for length in range(1, longest + 1):
        if length > 1:
            run = pc.binary_join_element_wise(run[:-1], words[length - 1:], " ")
        owner, last = text[:len(run)], text[length - 1:]
        coded = run.filter(pa.array(owner == last)).dictionary_encode()
        crc = np.array([zlib.crc32(x) % BUCKETS for x in coded.dictionary.cast(pa.binary()).to_pylist()], np.int64)
        buckets.append(crc[coded.indices.to_numpy()])
        owners.append(owner[owner == last])
    return np.concatenate(buckets), np.concatenate(owners), n_words


def bucket_counts(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """How many runs of all rows of `text` fall in each of the BUCKETS buckets."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches):
            n = np.bincount(run_buckets(batch["text"], longest)[0], minlength=BUCKETS)
            held = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(n[held])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for r in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousandth of a nat is one; every bucket counts once more than it was seen."""
    all_docs, all_target = float(docs.sum() + len(docs)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_docs / ((s + 1.0) * all_target)))
                     for s, t in zip(docs.tolist(), target.tolist())], np.int64)


def kth_key(rows: DataFrame, order: Sequence[str], k: int) -> tuple:
    """The key in place `k` (from 1) of `rows` in the order of the columns `order`.

    Each turn draws random pivot keys from the rows still in question, counts the
    rows below and at each, and goes on between the two pivots around place `k`.
    """
    kinds = [rows.schema[c].dataType for c in order]
    key, inside, passed, turn = F.struct(*order), F.lit(True), 0, 0

    def literal(values: tuple):
        return F.struct(*[F.lit(v).cast(kind).alias(c) for c, v, kind in zip(order, values, kinds)])

    while True:
        within = rows.where(inside)
        pivots = sorted(set(map(tuple, within.select(*order).orderBy(F.rand(turn)).limit(PIVOTS).collect())))
        counts = within.agg(*[F.count_if(key < literal(p)) for p in pivots], *[F.count_if(key == literal(p)) for p in pivots]).first()
        low = high = None
        for p, below, same in zip(pivots, counts, counts[len(pivots):]):
            if passed + below >= k:
                high = p
                break
            if passed + below + same >= k:
                return p
            low, gone = p, below + same
        if low is not None:
            inside, passed = inside & (key > literal(low)), passed + gone
        if high is not None:
            inside = inside & (key < literal(high))
        turn += 1


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED,
              longest: int = 1, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """All documents with their scores and, where drawn, their rank from 1: id, n_words,
    n_features, weight, score and rank.

    Of the documents with at least `min_words` words, `percent` % are drawn, those with
    the highest scores; ties go to the smaller id, a missing id last.  The noise comes
    from a hash of `seed` and the id, so reruns agree and rows with the same id share
    it; repeated rows are ranked each.  Null and empty texts weigh 0.  Without any
    document or target text the result is empty or weighs by the documents alone.
    """
    rows = docs.select(F.col(ident).alias("id"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(rows.select("text"), longest),
                         bucket_counts(target.select(F.col(text).alias("text")), longest))

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        bucket, owner, n_words = run_buckets(texts, longest)
        weight = np.bincount(owner, gains[bucket], minlength=len(texts)).astype(np.int64)
        n_features = np.bincount(owner, minlength=len(texts))
        return pa.StructArray.from_arrays([pa.array(x) for x in (n_words, n_features, weight)],
                                          ["n_words", "n_features", "weight"])

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    rows = rows.select("id", weigh("text").alias("w")).select("id", "w.*")
    rows = rows.withColumn("score", F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))))
    rows = saved(rows.select("*", (-F.col("score")).alias("down"), F.col("id").isNull().alias("unnamed"),
                             F.coalesce("id", F.lit(0)).alias("name"), F.monotonically_increasing_id().alias("row")))
    order, able = ["down", "unnamed", "name", "row"], F.col("n_words") >= min_words
    out = ["id", "n_words", "n_features", "weight", "score"]
    k = rows.where(able).count() * percent // 100
    if not k:
        return rows.select(*out, F.lit(None).cast("long").alias("rank"))
    last = F.struct(*[F.lit(v).cast(rows.schema[c].dataType).alias(c) for c, v in zip(order, kth_key(rows.where(able), order, k))])
    drawn = able & (F.struct(*order) <= last)
    ranked, _ = sorted_positions(rows.where(drawn), [], order)
    return ranked.select(*out, F.col("pos").alias("rank")).unionByName(
        rows.where(~drawn).select(*out, F.lit(None).cast("long").alias("rank")))
