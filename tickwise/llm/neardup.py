"""Near-duplicate documents by weighted MinHash of five-word shingles.

Signatures follow the dart method: hashed darts fall on a plane whose regions belong
to the shingles, each as wide as the shingle's weight; per coordinate the earliest
dart inside a text's regions is its value.  Two texts agree in a coordinate with the
probability of their weighted Jaccard similarity.  Bands of coordinates propose
pairs, the shingles themselves decide, and linked texts form groups."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import BLANKS, TEXT_ROWS, saved, small_side, stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, BAND_ROWS = 32, 6        # a pair at 0.8 meets in a band with probability 0.9999
MORE_CENTERS = 8
ROOM = (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY)
ROUNDING = 1e-6
UNPACKED_TEXTS = 100
GROUP_CHARS = 1_000_000
FEATURES = "id long, content binary, bands array<long>"
_BREAKS = dict.fromkeys(map(ord, BLANKS), " ")
_PLAIN = _BREAKS | dict.fromkeys(map(ord, string.punctuation))


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    """A well mixed 64-bit hash of each 64-bit number."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of all texts in order, and how many each text has.

    Words are compared in lower case and without ASCII punctuation, unless a text has
    nothing else.  A text of one to four words is one shingle, a text without words has none.
    """
    words = [[w for w in t.translate(_PLAIN).lower().split(" ") if w] or [w for w in t.translate(_BREAKS).split(" ") if w]
             for t in texts]
    size = np.array([len(ws) for ws in words], np.int64)
    flat = np.array([w for ws in words for w in ws], dtype=object)
    codes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, np.uint64)
    count = np.where(size > 0, np.maximum(size - SHINGLE_WORDS + 1, 1), 0)
    doc = np.repeat(np.arange(len(texts)), count)
    first = np.repeat(np.cumsum(size) - size, count) + np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    end = np.cumsum(size)[doc]
    out = np.zeros(len(doc), np.uint64)
    for i in range(SHINGLE_WORDS):
        at = first + i
        word = np.where(at < end, codes[np.minimum(at, max(len(codes) - 1, 0))], np.uint64(0)) if len(doc) else out
        out = _mix(out ^ word, i)
    return out, count


def unit_regions(shingle: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Split the region of a shingle, whose weight is its number of occurrences in
    its text, into parts of width one: a hash for each, the same in every text."""
    doc = np.repeat(np.arange(len(count)), count)
    order = np.lexsort((shingle, doc))
    s, d = shingle[order], doc[order]
    new = np.ones(len(s), bool)
    new[1:] = (s[1:] != s[:-1]) | (d[1:] != d[:-1])
    at = np.arange(len(s))
    nth = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(nth == 0, s, _mix(s + nth.astype(np.uint64), 77))


def dart_signatures(region: np.ndarray, count: np.ndarray, k: int) -> np.ndarray:
    """A row of k coordinates for each text: the hash of the earliest dart.

    In each unit region darts arrive at random times with rate 1, and a text waits
    until about k ln k + 2 k darts have fallen on it, so nearly every coordinate is
    hit.  A coordinate without a dart is 0.
    """
    doc = np.repeat(np.arange(len(count)), count)
    wait = (k * np.log(k) + 2 * k) / np.maximum(count, 1)
    time, until = np.zeros(len(region)), wait[doc]
    earliest = np.full(len(count) * k, np.inf)
    cells, times, names = [], [], []
    throw = 0
    while len(region):
        dart = _mix(region, 1000 + throw)
        time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        alive = time < until
        region, doc, time, until, dart = region[alive], doc[alive], time[alive], until[alive], dart[alive]
        name = _mix(dart, 7)
        cell = doc * k + (name % np.uint64(k)).astype(np.int64)
        np.minimum.at(earliest, cell, time)
        cells.append(cell)
        times.append(time)
        names.append(name)
        throw += 1
    out = np.zeros(len(count) * k, np.uint64)
    if cells:
        cell, time, name = map(np.concatenate, (cells, times, names))
        first = time == earliest[cell]
        out[cell[first]] = name[first]
    return out.reshape(-1, k)


def band_hashes(signatures: np.ndarray) -> np.ndarray:
    parts = signatures.reshape(len(signatures), BANDS, BAND_ROWS)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(BAND_ROWS):
        out = _mix(out ^ parts[:, :, i], 200 + i)
    return out.view(np.int64)


def _groups(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Ids and texts in groups of about GROUP_CHARS characters."""
    texts = rows["text"].tolist()
    part = np.cumsum([len(t) for t in texts]) // GROUP_CHARS if texts else np.zeros(0)
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        yield rows["id"].to_numpy()[a:b], texts[a:b]


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for ids, texts in _groups(rows):
            shingle, count = shingles(texts)
            region = unit_regions(shingle, count)
            bands = band_hashes(dart_signatures(region, count, BANDS * BAND_ROWS))
            start = np.cumsum(count) - count
            # Two sums of hashes name the shingles of a text with their counts.
            sums = [np.add.reduceat(np.append(_mix(region, salt), np.uint64(0)), start) if len(start) else start for salt in (3, 4)]
            content = np.stack([*sums, count.astype(np.uint64)], axis=1) if len(start) else np.zeros((0, 3), np.uint64)
            full = count > 0
            if full.any():
                yield pd.DataFrame({"id": ids[full], "content": [x.tobytes() for x in content[full]], "bands": list(bands[full])})


def _packed_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's regions as sorted 32-bit hashes, to compare texts exactly."""
    for rows in batches:
        for ids, texts in _groups(rows):
            shingle, count = shingles(texts)
            parts = np.split((unit_regions(shingle, count) >> np.uint64(32)).astype("<u4"), np.cumsum(count)[:-1])
            yield pd.DataFrame({"id": ids, "set": [np.sort(x).tobytes() for x in parts]})


def _jaccard(a: bytes, b: bytes) -> float:
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    if min(len(x), len(y)) < MIN_SIMILARITY * max(len(x), len(y)):
        return 0.0
    both = np.sort(np.concatenate([x, y]), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return common / (len(x) + len(y) - common)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield pd.DataFrame({"a": rows["a"], "b": rows["b"],
                            "similarity": [_jaccard(x, y) for x, y in zip(rows["x"], rows["y"])]})


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The similarity of each pair of texts: a, b and similarity."""
    x, y = (sets.select(F.col("id").alias(i), F.col("set").alias(s)) for i, s in (("a", "x"), ("b", "y")))
    return saved(pairs.select("a", "b").distinct().join(x, "a").join(y, "b")
                 .mapInPandas(_compare, "a long, b long, similarity double"), TEXT_ROWS)


def _differences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The shingles that only one of a text `x` and its center `y` has, a row for each.

    Of two texts with a similarity of MIN_SIMILARITY, at most ROOM of both sizes differs.
    `excess` is by how much a text differs from its center beyond its own part of that;
    `least` is the smallest excess of any text that it may have to be paired with.
    """
    for batch in batches:
        for start in range(0, len(batch), UNPACKED_TEXTS):
            rows = batch.iloc[start:start + UNPACKED_TEXTS]
            texts, centers = ([np.frombuffer(s, "<u4") for s in rows[side]] for side in "xy")
            parts = [np.setxor1d(x, y) for x, y in zip(texts, centers)]
            n, x, y = (np.array([len(s) for s in sets], np.int64) for sets in (parts, texts, centers))
            like = n <= ROOM * (x + y) + ROUNDING
            every = pd.DataFrame({"center": rows["center"].to_numpy(), "id": rows["id"].to_numpy(), "excess": n - ROOM * x,
                                  "least": np.where(like, ROOM * y, -ROOM * y)})
            yield every.loc[np.repeat(np.arange(len(n)), n)].assign(shingle=np.concatenate(parts).view("<i4"))


def rare_pairs(sets: DataFrame, some: DataFrame, groups: DataFrame, centers: DataFrame | None = None) -> DataFrame:
    """Pairs a > b, one of them in `some`, that may be MIN_SIMILARITY alike by their
    rare shingles; no pair that is gets lost, but for those already in one of `groups`.

    With `centers` (center and id), only texts of one center are paired, and they are
    compared by what sets them apart from it.  All that are like their center must be in
    its group already, or be compared with it besides.  Two texts that are alike, but not both like their center, differ
    from it in part in the same way: they share at least half the sum of their `excess`.
    Without a center the whole texts are compared, as if it were an empty one.

    With the differences of every text in one order, the rarest first, the place of the
    first that two texts share bounds how many they can share: `reach` is the largest
    excess of another text for which that is enough.  Before texts meet by a difference,
    those go that no text of another group there can reach.  So texts that vary a common
    one, each in its own way, are hardly ever paired, however many they are.
    """
    x, key = sets.select("id", F.col("set").alias("x")), ["center", "shingle"]
    if centers is None:
        both = x.select(F.lit(-1).cast("long").alias("center"), "id", "x", F.lit(b"").alias("y"))
    else:
        y = saved(sets.join(small_side(saved(centers.select(F.col("center").alias("id")).distinct())), "id", "left_semi"))
        both = centers.join(x, "id").join(small_side(y, MORE_CENTERS * 100).toDF("center", "y"), "center").select("center", "id", "x", "y")
    each = saved(both.mapInPandas(_differences, "center long, id long, excess double, least double, shingle int"), TEXT_ROWS)
    often = each.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    shared = each.join(often, key).groupBy("center", "id", "excess", "least").agg(
        F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    reach = 2 * (F.size("shared") - F.col("at")) - F.col("excess") + ROUNDING
    rare = shared.select("*", F.posexplode("shared").alias("at", "s")).select(
        "center", "id", "excess", "least", F.col("s.shingle").alias("shingle"), reach.alias("reach")).where("reach >= least")
    rare = saved(rare.join(small_side(groups), "id", "left").withColumn("group", F.coalesce("group", "id")))
    # The longest reach at each difference, and the longest of any other group.
    longest = rare.groupBy(*key, "group").agg(F.max("reach").alias("reach")).withColumn(
        "rank", F.row_number().over(Window.partitionBy(key).orderBy(F.desc("reach"), "group"))).where("rank <= 2")
    first, second = (F.max(F.when(F.col("rank") == i, F.struct("group", "reach"))) for i in (1, 2))
    longest = longest.groupBy(key).agg(first.alias("first"), second.alias("second")).where("second is not null")
    other = F.when(F.col("group") == F.col("first.group"), F.col("second.reach")).otherwise(F.col("first.reach"))
    rare = saved(rare.join(longest, key).where(F.col("excess") <= other).select(*key, "id", "group", "excess", "reach"))
    x, y = rare.join(small_side(some), "id", "left_semi").alias("x"), rare.alias("y")
    return x.join(y, [F.col(f"x.{k}") == F.col(f"y.{k}") for k in key] + [
        F.col("x.group") != F.col("y.group"), F.col("x.excess") <= F.col("y.reach"), F.col("y.excess") <= F.col("x.reach")]).select(
        F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()


def linked_groups(features: DataFrame, texts: DataFrame) -> DataFrame:
    """Groups of different texts linked by a similarity of MIN_SIMILARITY or more:
    id and group, for every id that has a link.

    Within a bucket of texts that agree in a band, all are compared with one center,
    the text that meets most others anywhere, and those unlike it with the next eight.
    So a bucket of n copies takes about n pairs.  Where a larger bucket then still holds
    several groups, the texts outside its main group are compared with a center of that
    group, and with all those of other groups that differ from this center in a like way, so
    no two texts of a bucket that are alike stay apart.
    """
    members = features.select("id", F.explode("bands").alias("bucket"))
    members = saved(members.join(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"))
    weight = saved(members.groupBy("id").agg(F.sum("n").alias("met")))
    sets = saved(texts.join(small_side(weight.select("id")), "id", "left_semi")
                 .mapInPandas(_packed_shingles, "id long, set binary"), TEXT_ROWS)
    ranked = members.join(weight, "id").select("bucket", F.col("id").alias("center"), F.row_number().over(
        Window.partitionBy("bucket").orderBy(F.desc("met"), "id")).alias("rank"))
    centers = saved(ranked.where(F.col("rank") <= 1 + MORE_CENTERS))
    like = F.col("similarity") >= MIN_SIMILARITY

    def around(some: DataFrame, now: str) -> DataFrame:
        return saved(some.join(centers.where(now), "bucket").where("id != center").select(
            "bucket", "id", F.greatest("id", "center").alias("a"), F.least("id", "center").alias("b")))

    first = around(members.select("bucket", "id"), "rank = 1")
    compared = _compared(first, sets)
    groups = _joined(compared.where(like), None)
    x, y = (small_side(groups).toDF(i, g) for i, g in (("a", "x"), ("b", "y")))
    unlike = saved(compared.where(~like).select("a", "b").join(x, "a", "left").join(y, "b", "left")
                   .where(F.coalesce("x", "a") != F.coalesce("y", "b")).select("a", "b"))
    open_ = first.join(small_side(unlike), ["a", "b"], "left_semi").select("bucket", "id")
    groups = _joined(_compared(around(open_, "rank > 1"), sets).where(like), groups)
    # All texts of a bucket without more centers have been compared with each other.
    apart = _outside_main_groups(members.where(F.col("n") > 1 + MORE_CENTERS), groups)
    if apart.isEmpty():
        return groups
    # A bucket's first center may be a stranger there, from which all others differ much and
    # in the same way.  So the text of the main group that meets most others takes its place.
    heads = weight.join(small_side(groups), "id", "left").groupBy(F.coalesce("group", "id").alias("main")).agg(
        F.max(F.struct("met", "id"))["id"].alias("center"))
    heads = saved(apart.select("bucket", "main").distinct().join(heads, "main").select("bucket", "center"))
    strangers = apart.join(small_side(heads), "bucket").select(F.greatest("id", "center").alias("a"), F.least("id", "center").alias("b"))
    centered = saved(members.join(small_side(heads), "bucket").where("id != center").select("center", "id").distinct())
    pairs = rare_pairs(sets, saved(apart.select("id").distinct()), groups, centered).unionByName(strangers)
    return _joined(_compared(pairs, sets).where(like), groups)


def _outside_main_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The texts of each bucket that are not in `main`, the group with most texts there: bucket, id and main.

    Of two texts of a bucket in different groups, one at least is among them.
    """
    members = saved(members.join(small_side(groups), "id", "left").select("bucket", "id", F.coalesce("group", "id").alias("group")))
    main = members.groupBy("bucket", "group").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "group"))["group"].alias("main"), F.count("*").alias("groups")).where("groups > 1")
    return saved(members.join(small_side(saved(main)), "bucket").where("group != main").select("bucket", "id", "main"))


def _joined(links: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The groups after more links."""
    edges = links.select("a", "b")
    return components(edges if groups is None else edges.unionByName(groups.toDF("a", "b")))


def components(edges: DataFrame) -> DataFrame:
    """Groups of linked ids: id and group, the smallest id that it is linked to.

    Each round ties the neighbours of every id to their smallest, first those above
    it and then those below; long chains shrink to stars in few rounds.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = saved(both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = saved(large.join(low, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u != v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("v").alias("id"), F.col("v").alias("group")).distinct()
            return saved(edges.select(F.col("u").alias("id"), F.col("v").alias("group")).unionByName(roots))
        state = now


def _grouped(ids: DataFrame) -> DataFrame:
    """The group of each id that is not its group's smallest, from a table of id and text."""
    ids = ids.select("id", F.coalesce("text", F.lit("")).alias("text"))
    features = saved(ids.mapInPandas(_features, FEATURES), TEXT_ROWS)
    texts = saved(features.groupBy("content").agg(F.min(F.struct("id", "bands")).alias("first")).select("content", "first.*"))
    groups = linked_groups(texts, ids).withColumnRenamed("id", "text_id")
    copies = features.select("id", "content").join(texts.select("content", F.col("id").alias("text_id")), "content")
    return saved(copies.join(groups, "text_id", "left").select("id", F.coalesce("group", "text_id").alias("group"))
                 .where("id != group").distinct())


def _members(docs: DataFrame, text: str, ident: str) -> tuple[DataFrame, DataFrame]:
    """The rows, as `doc` and a key `id` of their own, and the rows that are near-duplicates
    of others: id, group, whether the row lacks its own id (`unnamed`), and that (`name`)."""
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("id")))
    grouped = _grouped(rows.select("id", F.col("doc").getField(text).alias("text")))
    members = grouped.unionByName(grouped.select(F.col("group").alias("id"), "group").distinct())
    name = F.col("doc").getField(ident)
    return rows, saved(members.join(rows.select("id", name.isNull().alias("unnamed"), name.alias("name")), "id"))


def duplicate_groups(docs: DataFrame, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """Each document's group of near-duplicates: `doc` (the input row) and `group`,
    the smallest id in it.

    Null, empty and blank texts resemble nothing and are groups of their own.  Rows are
    told apart by keys of their own, so ids may be null or repeated; a group without any
    id is null.
    """
    rows, members = _members(docs, text, ident)
    names = saved(members.groupBy("group").agg(F.min("name").alias("first")))
    named = saved(members.select("id", "group").join(small_side(names), "group").select("id", "first"))
    return rows.join(small_side(named), "id", "left").select("doc", F.coalesce("first", F.col("doc").getField(ident)).alias("group"))


def one_of_each(docs: DataFrame, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Ids may be null or repeated; a row without an id stays only if no other in its group
    has one.
    """
    rows, members = _members(docs, text, ident)
    kept = saved(members.groupBy("group").agg(F.min(F.struct("unnamed", "name", "id")).alias("first")).select("first.id"))
    others = saved(members.join(small_side(kept), "id", "left_anti").select("id"))
    return rows.join(small_side(others), "id", "left_anti").select("doc.*")
