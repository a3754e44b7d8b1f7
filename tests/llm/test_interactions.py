"""The filter audit and its term matrix against plain versions, on rows made up for these tests."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import interactions, termmatrix


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    some = ["word{} ", "Capital{} ", "cash${} ", "same ", "same \t"]
    out = []
    for i in range(120):
        used = rng.sample(some, rng.randrange(1, 4))
        text = "".join(rng.choice(used).format(rng.randrange(900)) for _ in range(rng.randrange(150, 300)))
        out.append((i, text, rng.choice(["a", "b", None, "ü"])))
    out += [(200 + i, out[i % 9][1], "a") for i in range(30)]
    return out + [(300, None, "a"), (301, "", None), (302, "", "empty"), (None, out[0][1], "b"), (303, "once " * 20_000, "b"), (303, "once " * 20_000, "b")]


def failed(rows):
    first = {}
    for i, t, _ in rows:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))
    for i, t, part in rows:
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        yield i, part or "", "".join(f for f, x in zip("ABCDE", (
            len(w) < 200, 100 * len(set(w)) < 50 * len(w), 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
            re.search(r"[#$%&*|]", t), i is not None and i > first[t])) if x)


def test_every_order_matches_applying_the_filters(spark, rows):
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, words int").repartition(4)
    found = interactions.failures(docs)
    labelled = found.select("part", "fails", (F.coalesce("id", F.lit(0)) % 3 == 0).alias("good"), (F.coalesce("id", F.lit(0)) % 5 == 0).alias("toxic"))
    got = {(r.part, r.filter_order, r.step): r for r in interactions.audit(labelled).collect()}
    want = list(failed(rows))
    assert len({f for _, _, f in want}) > 12
    assert len(got) == 600 * len({p for _, p, _ in want})
    for part in {p for _, p, _ in want}:
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = [(i or 0, f) for i, p, f in want if p == part]
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                shapley[name] += len(gone)
                r, all_ = got[part, order, step], [f for _, p, f in want if p == part]
                assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == (
                    len(left), len(gone), sum(name in f for f in all_) - len(gone), all_.count(name),
                    sum(i % 3 == 0 for i, _ in gone), sum(i % 5 == 0 for i, _ in gone))
        assert all(got[part, order, k + 1].shapley == shapley[order[k]] for order in ("ABCDE", "EDCBA") for k in range(5))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    none = interactions.failures(docs).select("part", "fails", F.lit(True).alias("good"), F.lit(True).alias("toxic"))
    assert interactions.audit(none).count() == 0


@pytest.mark.parametrize("bits", [64, 8])
def test_matrix_numbers_words_alike_in_all_shards(spark, rows, bits):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(6)
    shards = termmatrix.matrix(docs.select(F.struct("doc_id", "text").alias("doc"), "text"), bits)
    terms = {r.term: r.word for r in termmatrix.dictionary(shards).collect()}
    assert len(terms) == len(set(terms.values())) == termmatrix.dictionary(shards).count()
    n = 0
    for s in shards.collect():
        starts, cells, counts = (np.frombuffer(x, t) for x, t in ((s.starts, "<i8"), (s.cells, "<i4"), (s.counts, "<i4")))
        for doc, a, b in zip(s.docs, starts, starts[1:]):
            assert dict(zip((terms[s.terms[i]] for i in cells[a:b]), counts[a:b])) == Counter(re.findall(r"[^\x20\x09-\x0D]+", doc.text or ""))
            n += 1
    assert n == len(rows)
