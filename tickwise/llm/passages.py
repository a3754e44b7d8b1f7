"""Repeated passages: words that stand in a window of words seen earlier are removed.

Every window of WINDOW words gets a Rabin-Karp hash.  Spark counts the occurrences of
each hash in document order, and every occurrence but the first is removed; the windows
of a document then merge into maximal intervals.

Windows travel in packs.  Neighbouring windows mostly share their smallest short run of
words, and equal windows always do, so a pack is dealt out by the hash of that run and
carries four more bytes for each window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.tokens import scrambled, split_words, text_groups, word_hashes

WINDOW = 20
SHORT_RUNS = 16         # short runs in a window; a pack has about half as many windows
BASE = 0x9E3779B97F4A7C15
BLOCK = 64


def rolling_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2^64, of all runs of `size` numbers."""
    n = len(codes)
    if n < size:
        return np.zeros(0, np.uint64)
    power, back = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    power[0] = back[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * np.cumprod(power))])
    return (sums[size:] - sums[:-size]) * np.cumprod(back)[:n - size + 1]


def sliding_min(x: np.ndarray, size: int) -> np.ndarray:
    """The least of each `size` neighbours."""
    width = 1
    while width < size:
        step = min(width, size - width)
        x, width = np.minimum(x[:-step], x[step:]), width + step
    return x


def _sorted_once(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The rows in document order, repeated rows once."""
    batch = batch.take(pc.sort_indices(batch, [("id", "ascending"), ("key", "ascending")], null_placement="at_start"))
    same = [pc.fill_null(pc.equal(c[1:], c[:-1]), False) for c in (batch["key"], batch["id"])]
    nulls = pc.is_null(batch["id"])
    again = pc.and_(same[0], pc.or_(same[1], pc.and_(nulls[1:], nulls[:-1])))
    return batch.filter(pa.concat_arrays([pa.array([True] * min(1, len(batch))), pc.invert(again)]))


def _packs(window: int):
    """Rows of consecutive windows of a text: where the first starts, how many there are,
    and either `prints`, or no prints if all were seen earlier in the same batch."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches):
            batch = _sorted_once(batch)
            words, count = split_words(batch["text"])
            coded = words.dictionary_encode()
            codes = word_hashes(coded.dictionary)[coded.indices.to_numpy()]
            text = np.repeat(np.arange(len(batch)), count)
            whole = scrambled(rolling_hashes(codes, window))
            runs = min(SHORT_RUNS, window)
            part = sliding_min(scrambled(rolling_hashes(codes, window - runs + 1)), runs)
            at = np.flatnonzero(text[:len(whole)] == text[window - 1:]) if len(whole) else np.zeros(0, np.int64)
            if not len(at):
                continue
            whole, part, text = whole[at], part[at], text[at]
            first = np.zeros(len(at), bool)
            first[np.unique(whole, return_index=True)[1]] = True
            new = np.ones(len(at), bool)
            new[1:] = (at[1:] != at[:-1] + 1) | (text[1:] != text[:-1]) | (first[1:] != first[:-1]) | (first[1:] & (part[1:] != part[:-1]))
            start = np.flatnonzero(new)
            size = np.diff(np.append(start, len(at)))
            fresh, owner = first[start], text[start]
            # What is sure to go is dealt out evenly.
            part = np.where(fresh, part[start], scrambled(whole[start] + at[start].astype(np.uint64)))
            prints = (whole[first] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            ends = np.concatenate([[0], np.cumsum(size * fresh)]).astype(np.int32)
            begin = (at[start] - (np.cumsum(count) - count)[owner]).astype(np.int32)
            owner = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.view(np.int64)), batch["id"].take(owner), batch["key"].take(owner), pa.array(begin),
                 pa.array(size.astype(np.int32)), pa.ListArray.from_arrays(pa.array(ends), pa.array(prints))],
                ["part", "id", "key", "start", "n", "prints"])
    return pack


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where windows start that also start earlier, from a table of id, key (of the text)
    and text: id, key and seen, an array of blocks of BLOCK words with a bit for each start."""
    kind = docs.schema["id"].dataType.simpleString()
    packs = docs.mapInArrow(_packs(window), f"part long, id {kind}, key long, start int, n int, prints array<int>")
    nth = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    each = packs.repartition("part").select("part", "id", "key", "start", "prints", nth.alias("i")).select(
        "part", "id", "key", (F.col("start") + F.col("i")).alias("at"), F.get("prints", F.col("i")).alias("print"))
    # The same document more than once shares its place in the order, and so its rank.
    place = F.rank().over(Window.partitionBy("part", "print").orderBy("id", "key", "at"))
    again = each.withColumn("place", place).where(F.col("print").isNull() | (F.col("place") > 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at") % BLOCK)
    blocks = again.groupBy("id", "key", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.bit_or(bit).alias("bits"))
    return blocks.groupBy("id", "key").agg(F.collect_list(F.struct("block", "bits")).alias("seen"))


def _cutter(window: int):
    @F.arrow_udf("text string, n_words long, removed array<struct<start: int, end: int>>")
    def cut(texts: pa.Array, seen: pa.Array) -> pa.Array:
        kept, sizes, removed = [], [], []
        for text, blocks in zip(texts.cast(pa.binary()).to_pylist(), seen.to_pylist()):
            words = (text or b"").split()
            gone = []
            if blocks:
                bits = np.array([b["bits"] for b in blocks], "<i8").view(np.uint8)
                start = np.flatnonzero(np.unpackbits(bits, bitorder="little"))
                start = np.array([b["block"] for b in blocks])[start // BLOCK] * BLOCK + start % BLOCK
                change = np.zeros(len(words) + 1, np.int64)
                change[start] += 1
                change[start + window] -= 1
                covered = np.cumsum(change) > 0
                gone = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).tolist()
                words = [w for w, c in zip(words, covered) if not c]
            kept.append(b" ".join(words).decode())
            sizes.append(len(words) + sum(b - a for a, b in gone))
            removed.append([{"start": a, "end": b} for a, b in gone])
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(sizes, pa.int64()),
             pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], ["text", "n_words", "removed"])
    return cut


def without_repeats(docs: DataFrame, window: int = WINDOW, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """All documents without the passages that stand earlier: doc (the input row), text
    (the words kept, joined by one space), n_words (before) and removed (intervals of words).

    A word goes if it lies in a window of `window` words whose like starts in a document
    with a smaller id, or earlier in the same one.  Documents with one id are ordered by a
    hash of their texts, a missing id comes first, and rows that repeat both id and text
    are one document.  Texts shorter than a window stay; null and empty texts have no words.
    """
    def named(doc):
        return doc.getField(ident).alias("id"), F.xxhash64(doc.getField(text)).alias("key")

    rows = docs.select(F.struct("*").alias("doc"))
    whole = F.col("doc")
    seen = repeated_windows(rows.select(*named(whole), whole.getField(text).alias("text")), window).toDF("id_", "key_", "seen")
    found = rows.select("doc", *named(whole)).join(seen, F.col("id").eqNullSafe(F.col("id_")) & (F.col("key") == F.col("key_")), "left")
    cut = _cutter(window)(whole.getField(text), F.col("seen"))
    return found.select("doc", cut.alias("cut")).select("doc", "cut.*")
