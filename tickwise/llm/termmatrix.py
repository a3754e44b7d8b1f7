"""Sparse document-term matrices in shards.

A shard is one row: some documents, and what words each of them holds how often, in
compressed sparse row form.  Columns are numbered alike in all shards: a word's number
is its 64-bit hash, so tasks need not agree on a dictionary first.  The few words that
would share a number are found once all shards are written and get others.  A shard
lists its words once, and its cells point into that list."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.llm.common import stored
from tickwise.llm.tokens import split_words, text_groups, word_hashes

ID_BITS = 64
SHARD_BYTES = 4_000_000     # of text


def _shard(bits: int, moved: dict[str, int]):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches, group_bytes=SHARD_BYTES):
            words, size = split_words(batch["text"])
            coded = words.dictionary_encode()
            names = coded.dictionary
            ids = (word_hashes(names) >> np.uint64(64 - bits)).view(np.int64)
            if moved:
                at = pc.index_in(names, pa.array(list(moved), pa.string()))
                ids = np.where(at.is_valid(), np.array(list(moved.values()))[pc.fill_null(at, 0)], ids)
            cell = np.repeat(np.arange(len(batch)), size) * len(names) + coded.indices.to_numpy()
            cell, count = np.unique(cell, return_counts=True)
            row, column = np.divmod(cell, max(len(names), 1))
            starts = np.searchsorted(row, np.arange(len(batch) + 1))
            one = pa.array([0, len(batch)], pa.int32()), pa.array([0, len(names)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(one[0], batch["doc"]), pa.array([starts.astype("<i8").tobytes()]),
                 pa.array([column.astype("<i4").tobytes()]), pa.array([count.astype("<i4").tobytes()]),
                 pa.ListArray.from_arrays(one[1], names), pa.ListArray.from_arrays(one[1], pa.array(ids))],
                ["docs", "starts", "cells", "counts", "words", "terms"])
    return build


def dictionary(shards: DataFrame) -> DataFrame:
    """Every word of the matrix with its column number: word and term."""
    return shards.select(F.explode(F.arrays_zip("words", "terms")).alias("w")).select(
        F.col("w.words").alias("word"), F.col("w.terms").alias("term")).distinct()


def _clashes(shards: DataFrame) -> list[str]:
    """Words that share their number with another.  Among n words about n^2 / 2^65 pairs do."""
    words = shards.select(F.explode(F.arrays_zip("words", "terms")).alias("w"))
    word = F.hash("w.words")
    shared = words.groupBy(F.col("w.terms").alias("term")).agg(F.min(word).alias("a"), F.max(word).alias("b")).where("a != b")
    terms = [r.term for r in shared.select("term").collect()]
    return [r.word for r in dictionary(shards).where(F.col("term").isin(terms)).collect()] if terms else []


def matrix(docs: DataFrame, bits: int = ID_BITS) -> DataFrame:
    """The document-term matrix of a table of `doc` (a struct of what to keep of each
    document) and `text`, written to the work folder.

    A row holds `docs` in order; `starts`, the place where each document's cells begin,
    and the end; the words that occur in it as `words`, with their column numbers as
    `terms`; and for each cell its place in those two as `cells` and how often the word
    occurs as `counts`.  Packed numbers are little-endian.  Null and empty texts have no
    cells, repeated documents have rows of their own.
    """
    cell = "docs array<{}>, starts binary, cells binary, counts binary, words array<string>, terms array<long>"
    schema = cell.format(docs.schema["doc"].dataType.simpleString())
    moved: dict[str, int] = {}
    while True:
        shards = stored(docs.mapInArrow(_shard(bits, moved), schema))
        clashing = _clashes(shards)
        if not clashing:
            return shards
        for word in clashing:
            new = hashlib.blake2b(f"{len(moved)} {word}".encode(), digest_size=8).digest()
            moved[word] = int.from_bytes(new, "little", signed=True)


def row_totals(shards: DataFrame) -> DataFrame:
    """Each document of the matrix with the sum of its row, `n_words`, and the number of
    its cells, `n_distinct`."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                starts, counts = (np.frombuffer(batch[c][i].as_py(), t) for c, t in (("starts", "<i8"), ("counts", "<i4")))
                upto = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [batch["docs"][i].values, pa.array(np.diff(upto[starts])), pa.array(np.diff(starts))],
                    ["doc", "n_words", "n_distinct"])

    schema = T.StructType([T.StructField("doc", shards.schema["docs"].dataType.elementType),
                           T.StructField("n_words", T.LongType()), T.StructField("n_distinct", T.LongType())])
    return shards.select("docs", "starts", "counts").mapInArrow(total, schema)
