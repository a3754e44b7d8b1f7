"""Corpus operators against brute force and exact round trips, on small rows made
up for these tests, with null, empty, repeated and very long ones among them."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickwise.llm import balltree, bpe, extract, licenses, lines, mixing, neardup, quality, shards, warc
from tickwise.llm.common import ARROW_ROWS, saved, stored

DOCS = "doc_id long, text string, source string, size long"     # size clashes with a result column


def words(rng, n):
    return " ".join(rng.choice("the of and stone river glass paper cloud seven north".split()) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = words(rng, 120)
    out = [(i, words(rng, rng.randrange(1, 200)), f"s{i % 12}", 0) for i in range(40)]
    out += [(100 + i, base, "s1", 0) for i in range(15)]
    out += [(200, base + " more", "s2", 0), (201, None, None, None), (202, "", "s3", 0), (203, " \n\t", None, 0),
            (204, words(rng, 30_000), "s4", 0), (205, "one", "s5", 0), (205, "one", "s5", 0), (206, "# # # | |\n" * 60, "s6", 0)]
    return out


def test_ledger_measures_repeated_phrases(spark, rows):
    for r in quality.ledger(spark.createDataFrame(rows, DOCS)).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", r.doc.text or "")
        count = Counter(zip(w, w[1:], w[2:]))
        covered = {i + k for i in range(len(w) - 2) if count[tuple(w[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
    kept = {r.doc_id for r in quality.apply_policy(spark.createDataFrame(rows, DOCS)).collect()}
    assert 100 in kept and not kept & {201, 202, 203, 205, 206}


def test_ablation_counts_documents_that_fail_one_rule_only(spark, rows):
    ledger = quality.ledger(spark.createDataFrame(rows, DOCS))
    failures = [r.failures for r in ledger.collect()]
    for r in quality.ablation(ledger).collect():
        bit = quality.mask(r.rule)
        assert (r.n_failed, r.n_kept_without) == (sum(f & bit > 0 for f in failures), sum(f == bit for f in failures))


def test_shards_are_even_and_slots_gapless(spark, rows):
    docs = spark.createDataFrame([r for r in rows if r[0] != 204], DOCS)
    placed = shards.into_shards(docs, 4).collect()
    assert len(placed) == len(rows) - 1
    size = Counter()
    for r in placed:
        size[r.shard] += r["size"]
    largest = max(r["size"] for r in placed)
    assert max(size.values()) - min(size.values()) <= 2 * largest
    for s in size:
        assert sorted(r.slot for r in placed if r.shard == s) == list(range(sum(r.shard == s for r in placed)))
    assert shards.into_shards(docs.limit(0), 4).count() == 0


def test_equal_texts_share_a_shard_unless_they_outweigh_it(spark):
    rng = random.Random(4)
    texts = [words(rng, rng.randrange(20, 60)) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(t for n, t in enumerate(texts) for _ in range(1 + 30 * (n % 60 == 0) + n % 3))]
    rows += [(None, None), (None, ""), (7, "")] + [(10_000 + i, "the copy that is everywhere") for i in range(3_000)]
    placed = shards.into_shards(spark.createDataFrame(rows, "doc_id long, text string"), 6).collect()
    assert Counter((r.doc.doc_id, r.doc.text) for r in placed) == Counter(rows)
    size, homes = Counter(), {}
    for r in placed:
        size[r.shard] += r["size"]
        homes.setdefault(r.doc.text or "", set()).add(r.shard)
    assert {t for t, h in homes.items() if len(h) > 1} == {"the copy that is everywhere"}
    assert len(size) == 6 and max(size.values()) - min(size.values()) < 0.03 * sum(size.values()) / 6
    for s in size:
        assert sorted(r.slot for r in placed if r.shard == s) == list(range(sum(r.shard == s for r in placed)))


def test_mix_meets_targets_and_repeats_itself(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix(docs).collect()
    again = mixing.mix(docs.repartition(5)).collect()
    key = lambda r: (r.id, r.copies)
    assert sorted(map(key, mixed)) == sorted(map(key, again))
    by_source = {}
    for r in mixed:
        by_source.setdefault(r.source, []).append(r)
        assert 0 <= r.copies <= 3
    assert abs(sum(v[0].target for v in by_source.values()) - sum(r["size"] for r in mixed)) < 1e-3
    for group in by_source.values():
        taken = sum(r["size"] * r.copies for r in group)
        assert abs(taken - group[0].target) <= max(r["size"] for r in group) + 1
    assert mixing.take(mixing.mix(docs, whole=True)).count() == sum(r.copies for r in mixed)


def test_mix_takes_rows_without_an_id_and_repeated_ids_by_their_own_count(spark):
    rows = [(None, f"no id {i}", "a") for i in range(6)] + [(7, f"same id {i}", "a") for i in range(6)] + [(8, "b " * 36, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, weight=F.lit(1), whole=True).collect()
    taken = Counter((r.doc_id, r.text) for r in mixing.take(mixing.mix(docs.repartition(3), weight=F.lit(1), whole=True)).collect())
    assert taken == Counter({(r.id, r.doc.text): r.copies for r in mixed if r.copies})
    assert {r[:2] for r in rows} == set(taken) and set(taken.values()) == {1}


def test_near_duplicates_match_all_pairs(spark, rows):
    got = {r.doc.doc_id: r.group for r in neardup.duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert {got[i] for i in [*range(100, 115), 200]} == {100}
    assert all(got[i] == i for i in range(40)) and got[202] == 202 and got[203] == 203


def test_rows_with_repeated_or_missing_ids_are_grouped_each(spark):
    same, other = "one two three four five six seven", "eight nine ten eleven twelve"
    rows = [(5, same), (5, other), (7, same.upper() + "!"), (8, other), (None, other), (3, None), (3, "# #"), (4, "# #"), (None, "alone here")]
    got = neardup.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter((r.doc.doc_id, r.doc.text, r.group) for r in got) == Counter(
        (i, t, g) for (i, t), g in zip(rows, [5, 5, 5, 5, 5, 3, 3, 3, None]))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    same, other, third = ("one two three four five six " + x for x in ("same", "other " * 9, "third " * 30))
    rows = [(9, same), (4, same), (4, same), (None, same), (None, other), (None, other), (5, third), (5, third), (5, "short"), (6, None)]
    got = neardup.one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert Counter(map(tuple, got)) == Counter([(4, same), (None, other), (5, third), (5, "short"), (6, None)])


def test_texts_with_a_common_passage_are_grouped_by_what_else_they_share(spark, monkeypatch):
    rng = random.Random(8)
    passage, rows = words(rng, 100), []
    for i in range(60):             # about 0.7 alike, so all meet in buckets
        rest = words(rng, 20)
        rows.append((i, f"{passage} {rest}"))
        if i % 5 == 0:
            rows += [(100 + i, f"{passage} {rest} end"), (200 + i, f"{passage[passage.index(' ') + 1:]} {rest} end")]

    def grams(text):
        w = text.split()
        return {tuple(w[k:k + 5]) for k in range(len(w) - 4)}

    sets = {i: grams(t) for i, t in rows}
    want = {i: i for i in sets}
    for i in sorted(sets):
        for k in sets:
            if k > i and len(sets[i] & sets[k]) >= 0.8 * len(sets[i] | sets[k]):
                want[k] = min(want[k], want[i])
    monkeypatch.setattr(neardup, "MORE_CENTERS", 1)
    got = neardup.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc.doc_id: r.group for r in got} == want


def test_groups_linked_only_by_texts_of_two_centers_are_joined(spark):
    rng = random.Random(5)
    line = words(rng, 130).split()
    # Each window of the line is 0.85 like the next and 0.71 like the one after that.
    first, second, third, last = (" ".join(line[k:k + 100]) for k in (0, 8, 16, 24))
    texts = [first, last, *(words(rng, 100) for _ in range(neardup.MORE_CENTERS - 1)), second, third]
    rows = list(enumerate(texts))
    features = spark.createDataFrame([(i, [1]) for i, _ in rows], "id long, bands array<long>")
    got = neardup.linked_groups(features, spark.createDataFrame(rows, "id long, text string")).collect()
    assert {r.id: r.group for r in got} == {0: 0, 1: 0, len(rows) - 2: 0, len(rows) - 1: 0}


def test_rare_pairs_lose_no_similar_pair_of_different_groups(spark):
    rng = random.Random(6)
    base = rng.sample(range(500), 60)
    sets = {i: np.unique(rng.sample(base, 56) + rng.sample(range(500), rng.randrange(8))).astype("<u4") for i in range(60)}
    frame = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in sets.items()], "id long, set binary")
    group = {i: i % 3 if i < 50 else i for i in sets}
    groups = spark.createDataFrame([(i, g) for i, g in group.items() if i < 50], "id long, group long")
    some = [i for i in sets if group[i] != 0]
    got = {(r.a, r.b) for r in neardup.rare_pairs(frame, spark.createDataFrame([(i,) for i in some], "id long"), groups).collect()}
    like = {(a, b) for a in sets for b in sets if a > b and group[a] != group[b]
            and neardup._jaccard(sets[a].tobytes(), sets[b].tobytes()) >= 0.8}
    assert like and like <= got and all(group[a] != group[b] for a, b in got)


def test_rare_pairs_lose_no_similar_pair(spark):
    rng = random.Random(3)
    base = [rng.sample(range(500), 60) for _ in range(6)]
    sets = {i: np.unique(rng.sample(base[i % 6], 56) + rng.sample(range(500), rng.randrange(8))).astype("<u4") for i in range(80)}
    frame = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in sets.items()], "id long, set binary")
    none = spark.createDataFrame([], "id long, group long")
    got = {(r.a, r.b) for r in neardup.rare_pairs(frame, frame.select("id").where("id < 30"), none).collect()}
    like = {(a, b) for a in sets for b in sets if a > b and b < 30 and neardup._jaccard(sets[a].tobytes(), sets[b].tobytes()) >= 0.8}
    assert like and like <= got and all(b < 30 for a, b in got)


def test_many_variants_of_one_text_are_not_all_compared(spark, monkeypatch):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(150)]

    def changed(text, times, name):
        return [f"{name}x{k}" if k in places else w for places in [set(rng.sample(range(len(text)), times))] for k, w in enumerate(text)]

    texts = [base] + [changed(base, 1 + i % 6, i) for i in range(300)]
    texts += [changed(texts[6], 1, "twin"), changed(texts[12], 1, "twin")]      # like one variant each, unlike the base
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    want = list(range(len(sets)))
    for i, k in ((i, k) for k in range(len(sets)) for i in range(k) if len(sets[i] & sets[k]) >= 0.8 * len(sets[i] | sets[k])):
        want = [min(want[i], want[k]) if g in (want[i], want[k]) else g for g in want]
    compared, compare = [], neardup._compared

    def counted(pairs, sets):
        compared.append(pairs.select("a", "b").distinct().count())
        return compare(pairs, sets)

    monkeypatch.setattr(neardup, "_compared", counted)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    features = spark.createDataFrame([(i, [1]) for i, _ in rows], "id long, bands array<long>")
    got = {r.id: r.group for r in neardup.linked_groups(features, spark.createDataFrame(rows, "id long, text string")).collect()}
    assert [got.get(i, i) for i in range(len(want))] == want and len(set(want)) > 50
    assert sum(compared) < 12 * len(rows)


def test_variants_are_compared_with_a_center_of_their_own(spark, monkeypatch):
    rng = random.Random(5)

    def variants(name, changes):
        return [" ".join(f"{name}{i}x{k}" if k in places else f"{name}{k}" for k in range(150))
                for i, n in enumerate(changes) for places in [set(rng.sample(range(150), n))]]

    own, others = variants("a", [1] * 20 + [9] * 20), variants("b", [0] + [1] * 60)
    # The stranger, id 40, meets more texts than any other, most of them in its own bucket.
    rows = [(i, t, [1, 2] if i == 40 else [1 if i < 40 else 2]) for i, t in enumerate(own + others)]
    used, pairs = [], neardup.rare_pairs
    monkeypatch.setattr(neardup, "rare_pairs", lambda *a: used.extend(r.center for r in a[3].collect()) or pairs(*a))
    frame = spark.createDataFrame(rows, "id long, text string, bands array<long>")
    got = {r.id: r.group for r in neardup.linked_groups(frame.select("id", "bands"), frame.select("id", "text")).collect()}
    assert got == {i: 0 for i in range(20)} | {i: 40 for i in range(40, 101)}
    assert len(set(used)) == 1 and used[0] < 20


def test_rows_pass_to_workers_in_batches_of_the_asked_size(spark):
    def sizes(batches):
        for rows in batches:
            yield pd.DataFrame({"n": [len(rows)]})

    before = spark.conf.get(ARROW_ROWS)
    got = [r.n for r in saved(spark.range(0, 2500, 1, 1).mapInPandas(sizes, "n int"), 1000).collect()]
    assert got == [1000, 1000, 500] and spark.conf.get(ARROW_ROWS) == before
    got = [r.n for r in stored(spark.range(0, 2500, 1, 1).mapInPandas(sizes, "n int"), 1000).collect()]
    assert got == [1000, 1000, 500] and spark.conf.get(ARROW_ROWS) == before


def test_lines_are_looked_up_once_for_a_filter_on_them(spark):
    known = saved(spark.createDataFrame([(1,), (2,)], "line long"))
    rows = spark.createDataFrame([([5, 2, 1],), ([7],), (None,)], "hashes array<long>")
    found = lines._with_places(rows, known).where("size(at) > 0")
    assert [r["at"] for r in found.collect()] == [[1, 2]]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_variants_meet_only_if_they_differ_alike_from_their_center(spark):
    rng = random.Random(9)
    sets = {0: set(range(100))}
    for i in range(1, 41):          # each 0.74 like the center
        sets[i] = set(rng.sample(range(100), 85)) | {1000 * i + k for k in range(15)}
    sets[41] = sets[1] - {1000} | {99_999}
    frame = spark.createDataFrame([(i, bytearray(np.array(sorted(x), "<u4").tobytes())) for i, x in sets.items()], "id long, set binary")
    none = spark.createDataFrame([], "id long, group long")
    centers = spark.createDataFrame([(0, i) for i in range(1, 42)], "center long, id long")
    got = neardup.rare_pairs(frame, centers.select("id"), none, centers).collect()
    assert [(r.a, r.b) for r in got] == [(41, 1)]


def test_signatures_estimate_weighted_similarity():
    texts = ["a b c d e f g h i j k l m n o p q r s t", "a b c d e f g h i j k l m n o p q r s x"]
    shingle, count = neardup.shingles(texts)
    one, two = neardup.dart_signatures(neardup.unit_regions(shingle, count), count, 4000)
    assert abs((one == two).mean() - 15 / 17) < 0.03


def test_components_join_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 51)], "a long, b long")
    assert {r.id: r.group for r in neardup.components(edges).collect()} == {**{i: 0 for i in range(31)}, 50: 50, 51: 50}


def test_boilerplate_goes_from_pages_but_not_from_copies(spark):
    rows = [(i, f"own words of page {i} and more of them\nall rights here", f"s{i}") for i in range(12)]
    rows += [(50 + i, "copied line one\ncopied line two", f"s{i}") for i in range(12)] + [(99, None, None), (98, "", "s1")]
    got = {r.doc.doc_id: r for r in lines.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(got) == len(rows) and got[99].text is None
    assert got[3].text == "own words of page 3 and more of them" and got[3].n_removed == 1
    assert got[55].text == "copied line one\ncopied line two"


def test_boilerplate_goes_from_pages_that_hold_little_else(spark):
    banner = "we and our partners use cookies to store what you read on this site"
    rows = [(i, f"{banner}\npage {i} of {words(random.Random(i), 6)}", f"s{i}") for i in range(12)] + [(20, banner, "s1")]
    article = [words(random.Random(i), 30) for i in range(50, 54)]
    near = [(30 + i, "\n".join([*article, f"seen on {i}"]), f"s{i}") for i in range(12)]
    docs = spark.createDataFrame(rows + near, "doc_id long, text string, source string")
    got = {r.doc.doc_id: r.text for r in lines.without_boilerplate(docs).collect()}
    assert got == {i: t for i, t, _ in near} | {i: t.replace(banner, "").strip() for i, t, _ in rows}


@pytest.mark.parametrize("sent", [4_000_000, 0])
def test_removed_lines_match_a_plain_version(spark, monkeypatch, sent):
    monkeypatch.setattr(lines, "MAX_LINES", sent)
    rng = random.Random(6)
    notice = "we use cookies to keep what you read"
    pool = [words(rng, 3) for _ in range(15)]       # some on many sites, some on few
    rows = [(i, "\n".join([words(rng, 9), *rng.sample(pool, rng.randrange(4)), " ", words(rng, 9), words(rng, 9)]), f"s{rng.randrange(14)}")
            for i in range(150)]
    article = [words(rng, 20) for _ in range(6)]
    rows += [(200 + i, "\n".join([notice, *article[i % 2:]]), f"s{i}") for i in range(14)]
    rows += [(300 + i, f"{words(rng, 12)}\n  {notice}\t\n{words(rng, 12)}", f"s{i}") for i in range(12)]
    rows += [(400, None, "s1"), (401, "", "s2"), (402, notice, None), (402, notice, None)]
    sites = {}
    for i, t, s in rows:
        for line in (t or "").split("\n"):
            sites.setdefault(line.strip(), set()).add("copies" if 200 <= i < 300 else s)
    got = lines.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows)
    removed = 0
    for r in got:
        own = None if r.doc.text is None else r.doc.text.split("\n")
        kept = None if own is None else [x for x in own if not x.strip() or len(sites[x.strip()]) < 10]
        assert (r.text, r.n_lines) == (None if own is None else "\n".join(kept), len(own or ()))
        removed += r.n_removed
    assert removed > 60


def test_license_notices_across_lines():
    scan = licenses.Scanner().scan
    assert [x[0] for x in scan("Some text.\nReleased under the MIT License.\nAll rights reserved.")] == ["MIT", "proprietary"]
    assert scan("Redistribution and use in source and binary\nforms, with or without modification, are permitted provided\n"
                "that the following conditions are met")[0][:2] == ("BSD-3-Clause", 1.0)
    assert scan("") == [] and scan("The right of the people.") == []


@pytest.mark.parametrize("text, names", [
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("See the file, it is released under the MIT License and all rights reserved by others stay", ["MIT", "proprietary"]),
    ("It was released under the MIT Press name, or licensed under the Apache License, Version 1.1.", []),
    *((f"# {licenses._GNU.format('program', ';', kind, ';', version)} See it.", [name]) for kind, version, name in (
        ("General", "2", "GPL-2.0"), ("General", "3", "GPL-3.0"), ("Lesser General", "2.1", "LGPL-2.1"),
        ("Lesser General", "3", "LGPL-3.0"), ("Affero General", "3", "AGPL-3.0"))),
    ("// SPDX-License-Identifier: MIT", ["MIT"]),
    ("# SPDX-License-Identifier: CC-BY-SA-4.0", ["CC-BY-SA-4.0"]),
    ("Licensed under the Apache License 2.0.", ["Apache-2.0"]),
    ("Licensed under GPLv3.", ["GPL-3.0"]),
    ("Sold by a firm licensed under the GNU treaty of 2.0 parts", []),
    ("Copyright Jo. " + (licenses._BSD + licenses._AS_IS).replace("COPYRIGHT HOLDER ", "REGENTS "), ["BSD-2-Clause"]),
])
def test_license_notices_inside_sentences_and_by_version(text, names):
    assert [x[0] for x in licenses.Scanner().scan(text)] == names


@pytest.mark.parametrize("notice, times", [("Released under the MIT License.", 4000), (licenses._MIT, 250)])
def test_repeated_notices_are_each_found_in_linear_time(notice, times):
    scanner, start = licenses.Scanner(), time.perf_counter()
    found = scanner.scan(f"{notice}\n" * times)
    assert [x[0] for x in found] == ["MIT"] * times and time.perf_counter() - start < 10


def test_main_text_leaves_out_what_stands_beside_the_article():
    story = "The story of the fox &amp; the hound is one that was told by many of the old people in this town."
    page = f"""<head><title>x</title></head><nav><a href="/">Home</a></nav><div class="ad">Buy the best of the shoes in the town
        with this offer that is made for you and all of the others.</div><article><h1>A  title</h1><p>{story}<p>Short<br>one.</article>
        <section class="comments"><p>{story}</p></section><script>var a = "</p>";</script><footer>The end of the page</footer>"""
    assert extract.main_text(page) == "A title\n" + story.replace("&amp;", "&") + "\nShort one."
    assert extract.main_text(None) == extract.main_text("") == ""


STORY = "The story of the fox and the hound is one that was told by many of the old people in this town."


@pytest.mark.parametrize("page", [
    "<body><form id=f><div><p>{}</div></form>",
    "<div class='content-sidebar-wrap'><article><p>{}</article><div class=sidebar><p>{other}</div></div>",
    "<div class='has-sidebar'><main><p>{}</main></div><div class=comments><p>{other}<p>{other}<p>{other}</div>",
    "<html class='has-sidebar'><div class='has-sidebar'><p>{}</div>",
    "<html><head><title>x</title><meta charset=utf-8><body><p>{}",
    "<head><title>x</title><script>'<p>'</script><p>{}",
    "<article><p>{}</article><div class=comments><article><p>{other}</article><article><p>{other}</article></div>",
    "<article><p>{}</article><div class=related><article><p>{other}</article></div><form><p>{other}</form>",
])
def test_main_text_is_found_inside_wrappers_and_after_an_open_head(page):
    assert extract.main_text(page.format(STORY, other=STORY.replace("fox", "cat"))) == STORY


OTHER = STORY.replace("fox", "cat")


@pytest.mark.parametrize("page, text", [
    (f"<div class='post has-comments'><p>{STORY}</div>", STORY),
    (f"<div class='content related-wrap'><article><p>{STORY}</article></div>", STORY),
    (f"<article><p>{STORY}<p><a href=x>{OTHER}</a></article>", f"{STORY}\n{OTHER}"),
    (f"<article><p>{STORY}<ol><li><a href=x>First source of it</a><li><a href=y>Second</a></ol></article>",
     f"{STORY}\nFirst source of it\nSecond"),
    (f"<article><p>{STORY}<section id=side-effects><h2 id=search>Search</h2><p>{OTHER}</section></article>", f"{STORY}\nSearch\n{OTHER}"),
    (f"<article><p>{STORY} And <span class='market-share'>12 percent</span> of it.</article>", f"{STORY} And 12 percent of it."),
    (f"<article><p>{STORY}</article>" + "".join(f"<div class='{x}'><p>{OTHER}</div>" for x in (
        "reader-comments", "ad-slot-3", "cookie-notice", "share-buttons", "js-newsletter-signup", "site-header")), STORY),
    (f"<article><p>{STORY}</article><a href='cut off", STORY),
])
def test_names_and_links_are_only_hints(page, text):
    assert extract.main_text(page) == text


@pytest.mark.parametrize("tag", ["<a ", "<div>a ", "<table><td>a ", "<td>a ", "<a \"", "<b class='x y'>"])
def test_unclosed_tags_take_linear_time(tag):
    start = time.perf_counter()
    extract.main_text(tag * 20_000)
    assert time.perf_counter() - start < 10


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tokens_equal_the_reference_encoder_and_decode(spark, rows):
    tiktoken = pytest.importorskip("tiktoken")
    exact = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.load_ranks(), special_tokens={})
    odd = ["  a   b\n\n c ", "x" * 3000, "naïve 中文 😀 ½ don't", "\x1c \x85a"]
    docs = spark.createDataFrame([(r[1],) for r in rows] + [(x,) for x in odd], "text string")
    coded = docs.select("text", bpe.encode(spark, F.col("text")).alias("ids"), bpe.coded(spark, F.col("text")).alias("c"))
    for r in coded.select("*", bpe.decode(spark, F.col("ids")).alias("back")).collect():
        assert (r.c.ids, r.c.decoded) == (r.ids, r.back)
        assert np.frombuffer(r.ids, "<u4").tolist() == exact.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")


def test_top_k_is_exact(spark, monkeypatch):
    monkeypatch.setattr(balltree, "SHARD_ROWS", 150)
    monkeypatch.setattr(balltree, "QUERY_ROWS", 8)
    rng = np.random.default_rng(2)
    points = rng.integers(-9, 9, (600, 6))
    data = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [1.0])]
    vectors = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, balltree.top_k(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()))
    want = []
    for q in range(0, 600, 20):
        best = sorted((-int(points[q] @ points[i]), i) for i in range(600) if i != q)[:5]
        want += [(q, n + 1, i, float(-s)) for n, (s, i) in enumerate(best)]
    assert got == want


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a/", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b/", None), (4, "http://c/", ""), (5, "u", "x\r\n\r\ny" * 9)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w")
    got = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/w").collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None}
    assert bytes(got[1].payload).decode() == "<p>é</p>" and got[3].payload_bytes == len("<p>é</p>".encode())
    assert warc.read_archives(spark, f"{scratch}/w").schema.simpleString() == spark.createDataFrame([], warc.RECORD).schema.simpleString()
    whole = warc.gzip_member(warc.make_record(1, "u", b"abc", None))
    with pytest.raises(ValueError):
        list(warc.read_records(whole[:-9]))


def test_every_page_has_a_record_in_archives_of_bounded_size(spark, scratch, monkeypatch):
    big = (1 << 60) + 1         # not a float
    pages = [(None, "n", "same"), (None, "n", None), (None, "n", "own"), (big, "a", "same"), (big + 1, "b", "same")]
    pages += [(i, "u", words(random.Random(i), 400)) for i in range(40)]
    monkeypatch.setattr(warc, "BUNDLES_PER_FILE", 2)
    monkeypatch.setattr(warc, "BUNDLE", 4_000)
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{scratch}/many")
    got = warc.read_archives(spark, f"{scratch}/many").collect()
    assert Counter((r.page_id, r.payload_bytes, r.refers_to) for r in got) == Counter(
        (i, len(t or ""), big if t == "same" and i != big else None) for i, _, t in pages)
    assert spark.read.format("binaryFile").load(f"{scratch}/many").count() > 5
