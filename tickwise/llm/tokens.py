"""Words of many texts at once, as Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 16_000_000


def text_groups(batches: Iterator[pa.RecordBatch], text: str = "text", group_bytes: int | None = None) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `group_bytes` of text (GROUP_BYTES by default), so
    that the arrays made from a batch stay small; a longer text is a batch of its own."""
    group_bytes = group_bytes or GROUP_BYTES
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(size // group_bytes)) + 1
        for a, b in pairwise([0, *cuts.tolist(), len(size)]):
            if b > a:
                yield batch.slice(a, b - a)


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """All words of the texts in order, and how many each text has.  Space, tab, line
    feed, vertical tab, form feed and carriage return part words; a null text has none."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    found = parts.flatten()
    full = pc.not_equal(pc.binary_length(found), 0)
    upto = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return found.filter(full), np.diff(upto[parts.offsets.to_numpy()])


def word_hashes(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each distinct word of a dictionary."""
    if not len(words):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(np.array(words.to_pylist(), dtype=object), categorize=False)


def scrambled(x: np.ndarray) -> np.ndarray:
    """64-bit numbers whose every bit depends on all bits of the input."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
