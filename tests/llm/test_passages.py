"""Removal of repeated passages against a plain version, on rows made up for these tests."""

import random

import pytest

from tickwise.llm import passages, tokens


def expected(rows, window):
    """Kept words and removed intervals, by document."""
    docs = sorted({(i, t) for i, t in rows}, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, out = set(), {}
    for i, text in docs:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            if (w := tuple(words[k:k + window])) in seen:
                gone[k:k + window] = [True] * window
            seen.add(w)
        out[i, text] = len(words), b" ".join(w for w, g in zip(words, gone) if not g).decode(), sum(gone)
    return out


def check(spark, rows, window):
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, key int").repartition(5)
    got = passages.without_repeats(docs, window).collect()
    want = expected(rows, window)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.text, sum(x.end - x.start for x in r.removed)) == want[r.doc.doc_id, r.doc.text]
        edges = [x for s in r.removed for x in (s.start, s.end)]
        assert edges == sorted(set(edges))      # maximal: no two intervals touch


@pytest.mark.parametrize("window", [1, 3, 20])
def test_removed_words_match_a_plain_version(spark, window):
    rng = random.Random(window)
    passage = [" ".join(rng.choices("abcdefgh", k=40)) for _ in range(4)]
    rows = [(i, " ".join(rng.choice([*passage, " ".join(rng.choices("abcdefghijklmnop", k=9)), "\nñ\t中"]) for _ in range(rng.randrange(6))))
            for i in range(120)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "w " * 3000), (204, "w " * 50), (205, "a b c " * 40), (None, passage[0] + " x"), (3, rows[3][1])]
    check(spark, rows, window)


def test_groups_of_texts_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(tokens, "GROUP_BYTES", 300)
    rng = random.Random(2)
    line = " ".join(f"w{i}" for i in range(25))
    check(spark, [(i, f"{rng.random()} {line} {rng.random()}") for i in range(60)], 20)


def test_no_documents(spark):
    assert passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
