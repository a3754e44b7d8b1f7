"""Byte-level BPE: texts to token ids by a rank file, and ids back to bytes.

A text is cut into words by the vocabulary's split pattern.  Each distinct word is
encoded once per task, by folding the ranked merges over its bytes, and looked up
afterwards; decoding joins the byte pieces of the ids."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = regex.compile(PATTERN).findall
SPACE_RUN = regex.compile(r" \s|\s ").search
CACHED_WORDS = 150_000
GROUP_CHARS = 1_000_000
LONG_WORD = 64
NO_RANK = np.iinfo(np.int64).max


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """The ranks in the file `path`, by default RANKS_FILE under $TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (x.split() for x in lines if x.strip())}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: neighbours whose union has the lowest rank are merged,
    the leftmost first, until no union has a rank.

    Candidates wait in a heap, so a word of n bytes takes n log n steps.
    """
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    end = list(range(1, n + 1))      # where the part that starts here ends; 0: merged away
    before = list(range(-1, n))      # start of the part in front of the one that starts here
    heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
    heapq.heapify(heap)

    def offer(a: int, b: int) -> None:
        stop = end[b]
        rank = ranks.get(word[a:stop])
        if rank is not None:
            heapq.heappush(heap, (rank, a, stop))

    while heap:
        _, a, stop = heapq.heappop(heap)
        b = end[a]
        if not b or b >= n or end[b] != stop:      # one of the two parts has changed
            continue
        end[a], end[b] = stop, 0
        if stop < n:
            before[stop] = a
            offer(a, stop)
        if before[a] >= 0:
            offer(before[a], a)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at:end[at]]])
        at = end[at]
    return ids


class Merges:
    """The ranks, also by pairs of token ids, to merge many words at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        pairs = sorted((ranks[piece[:i]] << 32 | ranks[piece[i:]], rank) for piece, rank in ranks.items()
                       for i in range(1, len(piece)) if piece[:i] in ranks and piece[i:] in ranks)
        self.keys, self.union = np.array(pairs or [(-1, NO_RANK)], np.int64).T
        self.byte = np.array([ranks[bytes([i])] for i in range(256)])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.union[at], NO_RANK)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word.

        Every step merges the best pair of every word that still has one, so the
        unfinished words of a length meet the words that start at that length.
        """
        out: list[bytes] = [b""] * len(words)
        by_length: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            if len(w) > LONG_WORD:
                out[i] = np.array(merge_word(w, self.ranks), "<u4").tobytes()
            else:
                by_length.setdefault(len(w), []).append(i)
        longest = max(by_length, default=0)
        which = np.zeros(0, int)
        ids, rank = np.zeros((0, longest), np.int64), np.zeros((0, max(longest - 1, 0)), np.int64)
        for length in range(longest, 0, -1):
            if new := by_length.get(length):
                fresh = self.byte[np.frombuffer(b"".join(words[i] for i in new), np.uint8)].reshape(-1, length)
                which, ids = np.append(which, new), np.vstack([ids, fresh])
                rank = np.vstack([rank, self._rank(fresh[:, :-1], fresh[:, 1:])])
            if not len(which):
                ids, rank = ids[:, 1:], rank[:, 1:]
                continue
            at = rank.argmin(axis=1) if length > 1 else np.zeros(len(which), int)
            best = rank[np.arange(len(which)), at] if length > 1 else np.full(len(which), NO_RANK)
            done = best == NO_RANK
            for i, row in zip(which[done].tolist(), ids[done].astype("<u4")):
                out[i] = row.tobytes()
            which, ids, rank, at, best = which[~done], ids[~done], rank[~done], at[~done], best[~done]
            if length == 1:
                break
            rows, column = np.arange(len(which)), np.arange(length - 1)
            ids[rows, at] = best
            ids = np.take_along_axis(ids, column + (column > at[:, None]), 1)
            rank = np.take_along_axis(rank, column[:-1] + (column[:-1] >= at[:, None]), 1)
            left, right = at > 0, at < length - 2
            rank[rows[left], at[left] - 1] = self._rank(ids[rows[left], at[left] - 1], ids[rows[left], at[left]])
            rank[rows[right], at[right]] = self._rank(ids[rows[right], at[right]], ids[rows[right], at[right] + 1])
        return out


class Encoder:
    """Encodes texts, keeping the ids of the distinct words that it has met."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.known: dict[str, bytes] = {}       # a word behind a space, without that space
        self.whole: dict[str, bytes] = {}       # a word as it stands

    def _learn(self, texts: set[str], known: dict[str, bytes], before: str) -> None:
        """Bring the ids of `texts`, each behind `before`, into `known`."""
        if new := [x for x in texts if x not in known]:
            cut = [[w.encode("utf-8", "surrogatepass") for w in SPLIT(before + x)] for x in new]
            words = list({w for ws in cut for w in ws})
            ids = dict(zip(words, self.merges.merge(words)))
            known.update(zip(new, [b"".join([ids[w] for w in ws]) for ws in cut]))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) + len(self.whole) > CACHED_WORDS:
            self.known, self.whole = {}, {}
        # A space alone between two other characters always starts a word.
        parts = [[t] if SPACE_RUN(t) else t.split(" ") for t in texts]
        self._learn({x for p in parts for x in p[1:]}, self.known, " ")
        self._learn({p[0] for p in parts}, self.whole, "")
        known = self.known
        out = [self.whole[p[0]] + b"".join([known[x] for x in p[1:]]) for p in parts]
        self.whole = {x: ids for x, ids in self.whole.items() if len(x) <= LONG_WORD}
        return out


def _groups(texts: pd.Series) -> Iterator[list[str]]:
    """Texts in groups of about GROUP_CHARS characters."""
    group, size = [], 0
    for t in texts:
        group.append(t)
        size += len(t)
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode(spark: SparkSession, text: Column, ranks_path: str | None = None) -> Column:
    """Token ids of a text, packed as little-endian unsigned 32-bit integers.

    Texts are encoded whole and without special tokens; a null or empty text has
    no ids.  The rank table is broadcast: its size is the vocabulary's.
    """
    merges = spark.sparkContext.broadcast(Merges(load_ranks(ranks_path)))

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(merges.value)
        for texts in batches:
            for group in _groups(texts):        # Spark takes the results in smaller batches than the texts
                yield pd.Series(encoder.encode(group), dtype=object)

    return ids(F.coalesce(text, F.lit("")))


def coded(spark: SparkSession, text: Column, ranks_path: str | None = None) -> Column:
    """A struct of a text's token ids, as ``encode`` packs them, and of `decoded`, the bytes
    that they stand for.  One Python worker does both, where ``decode(encode(text))`` would
    keep two for each task."""
    ranks = load_ranks(ranks_path)
    merges, pieces_of = (spark.sparkContext.broadcast(x) for x in (Merges(ranks), {i: piece for piece, i in ranks.items()}))

    @F.pandas_udf(T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())]))
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, piece = Encoder(merges.value), pieces_of.value.__getitem__
        for texts in batches:
            for group in _groups(texts):
                ids = encoder.encode(group)
                yield pd.DataFrame({"ids": ids, "decoded": [b"".join(map(piece, np.frombuffer(x, "<u4").tolist())) for x in ids]})

    return both(F.coalesce(text, F.lit("")))


def decode(spark: SparkSession, ids: Column, ranks_path: str | None = None) -> Column:
    """The bytes that packed token ids stand for; null stays null.  An id outside
    the vocabulary is an error."""
    pieces_of = spark.sparkContext.broadcast({i: piece for piece, i in load_ranks(ranks_path).items()})

    @F.pandas_udf("binary")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        piece = pieces_of.value.__getitem__
        for packed in batches:
            yield pd.Series([None if x is None else b"".join(map(piece, np.frombuffer(x, "<u4").tolist()))
                             for x in packed], dtype=object)

    return text(ids)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
