"""Importance resampling against a plain version, on rows made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tickwise.llm import importance


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % importance.BUCKETS for r in runs]


def expected(rows, target, percent, min_words, longest):
    docs = [(i, *features(t, longest)) for i, t in rows]
    s, t = Counter(b for d in docs for b in d[2]), Counter(b for x in target for b in features(x, longest)[1])
    n_docs, n_target = sum(s.values()) + importance.BUCKETS, sum(t.values()) + importance.BUCKETS
    out = []
    for i, n_words, found in docs:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n_docs / ((s[b] + 1) * n_target))) for b in found)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    able = sorted((r for r in out if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    drawn = able[:len(able) * percent // 100]
    return sorted([(*r, k + 1) for k, r in enumerate(drawn)] + [(*r, None) for r in out if not any(r is d for d in drawn)], key=str)


@pytest.mark.parametrize("longest, percent", [(1, 10), (1, 100), (3, 35)])
def test_scores_and_ranks_match_a_plain_version(spark, longest, percent):
    rng = random.Random(longest)
    vocabulary = "Stone river GLASS paper naïve 中文 x_1 don't 42 the of".split()
    rows = [(i * 7 % 301, " ".join(rng.choices(vocabulary, k=rng.randrange(60)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, " ,;\x7f\x00 "), (None, "stone " * 30), (903, "river " * 9000), (904, "same " * 25), (904, "same " * 25)]
    target = ["glass paper glass", None, "", "The river, the stone"]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double").repartition(5)
    got = importance.resampled(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent, 20, longest=longest)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, target, percent, 20, longest)


def test_without_documents_or_target(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert importance.resampled(docs.limit(0), docs).count() == 0
    assert [r["rank"] for r in importance.resampled(docs, docs.limit(0), 100, 1).collect()] == [1]


def test_quickselect_finds_every_place(spark):
    rng = random.Random(1)
    keys = [(rng.randrange(9), i) for i in range(200)]
    rows = spark.createDataFrame(keys, "a int, b long").repartition(7).cache()
    for k in (1, 2, 77, 199, 200):
        assert importance.kth_key(rows, ["a", "b"], k) == sorted(keys)[k - 1]
