"""Shards of near-equal bytes by a histogram sort.

Documents have a place in one fixed order.  Shard boundaries (splitters) are found
by counting the exact bytes in cells between candidate boundaries and refining
only the cells that hold a splitter, until each is within tolerance.  Then the
documents move once.  Texts whose copies fill much of a shard are dealt out first,
and the splitters share out the room that is left."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import saved

PROBES = 512            # cells that each pass cuts an open interval into
TOLERANCE = 0.001       # of a shard's ideal bytes
ROWS_PER_CELL = 250_000
LAST = (1 << 62) - 1    # the highest place
MAX_CELLS = 2_048       # numbering cells of one shard
HEAVY = 0.02            # of a shard's ideal bytes: a text with more in all copies is dealt out


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus 8 for its length field; null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long")


def _place(text: Column, ident: Column) -> list[Column]:
    """The fixed order: by text hash, which puts equal texts together, then by id
    hash, which parts large groups of copies.  Both are 62-bit numbers."""
    return [F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 2),
            F.shiftrightunsigned(F.xxhash64(F.coalesce(ident.cast("string"), F.lit("")), F.lit(1)), 2)]


@dataclass(frozen=True)
class _Interval:
    """Places lo..hi of one level; at level 1 all share the text hash `of`."""

    lo: int
    hi: int
    before: int
    of: int | None = None

    @property
    def step(self) -> int:
        return (self.hi - self.lo) // PROBES + 1


def _cells(rows: DataFrame, intervals: list[_Interval]) -> dict[int, list[tuple[int, int, int, int]]]:
    """Of each interval the non-empty cells in order: bytes, cell, lowest and
    highest place.  At most PROBES small rows per splitter reach the driver."""
    which, cell, place = F.lit(None).cast("int"), F.lit(None).cast("long"), F.lit(None).cast("long")
    for i, v in enumerate(intervals):
        level = F.col("h1") if v.of is None else F.col("h2")
        inside = level.between(v.lo, v.hi) & (F.lit(True) if v.of is None else F.col("h1") == v.of)
        which = F.when(inside, F.lit(i)).otherwise(which)
        cell = F.when(inside, F.expr(f"({'h1' if v.of is None else 'h2'} - {v.lo}L) div {v.step}L")).otherwise(cell)
        place = F.when(inside, level).otherwise(place)
    found = (rows.select(which.alias("i"), cell.alias("cell"), place.alias("place"), "size").where("i IS NOT NULL")
             .groupBy("i", "cell").agg(F.sum("size").alias("b"), F.min("place").alias("lo"), F.max("place").alias("hi")))
    out: dict[int, list[tuple[int, int, int, int]]] = {i: [] for i in range(len(intervals))}
    for r in sorted(found.collect(), key=lambda r: (r["i"], r["cell"])):
        out[r["i"]].append((r["b"], r["cell"], r["lo"], r["hi"]))
    return out


def heavy_texts(rows: DataFrame, shards: int, ideal: float) -> list[list[int]]:
    """For each shard the text hashes dealt to it, and last the bytes they fill.

    These are the texts whose copies weigh HEAVY of an ideal shard or more, so at most
    shards / HEAVY of them reach the driver.  The heaviest go first, each to the emptiest
    shard.  A text that outweighs a whole shard is left to the splitters, which part it.
    """
    homes: list[list[int]] = [[0] for _ in range(shards)]
    found = rows.groupBy("h1").agg(F.sum("size").alias("b")).where(F.col("b").between(HEAVY * ideal, ideal)).collect()
    for r in sorted(found, key=lambda r: (-r["b"], r["h1"])):
        home = min(homes, key=lambda x: x[-1])
        home[-1:] = [r["h1"], home[-1] + r["b"]]
    return homes


def splitters(rows: DataFrame, room: list[float], tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """The last place (h1, h2) of every shard but the last, for rows with the
    columns h1, h2 and size; `room` holds the bytes that each shard has left, and all
    rows are shared out in proportion to it.  An empty table has no splitters.

    A splitter inside a group of equal texts moves to the nearer end of it, unless
    the group outweighs a shard.
    """
    whole = rows.agg(F.sum("size"), F.min("h1"), F.max("h1")).first()
    if whole[0] is None:
        return []
    total, lo, hi = whole
    shards, scale = len(room), total / (sum(room) or 1)
    targets = [x * scale for x in accumulate(room)]
    slack = tolerance * total / shards
    found: dict[int, tuple[int, int]] = {}
    open_: dict[int, _Interval] = {k: _Interval(lo, hi, 0) for k in range(1, shards)}
    while open_:
        intervals = sorted(set(open_.values()), key=lambda v: (v.of or 0, v.lo, v.before))
        cells = _cells(rows, intervals)
        for k, v in list(open_.items()):
            target, below = min(targets[k - 1], total), v.before
            for size, _, first, final in cells[intervals.index(v)]:
                if below + size >= target:
                    break
                below += size
            # The splitter lies in the cell first..final; an end of it may be near enough.
            under, over = target - below, below + size - target
            one = first == final and (v.of is not None or size <= max(room))
            if min(under, over) <= slack or one:
                at = first - 1 if under < over else final
                found[k] = (at, LAST) if v.of is None else (v.of, at)
                del open_[k]
            elif first == final:
                open_[k] = _Interval(0, LAST, below, of=first)
            else:
                open_[k] = _Interval(first, final, below, v.of)
    return [found[k] for k in sorted(found)]


def into_shards(docs: DataFrame, shards: int, text: str = "text", ident: str = "doc_id",
                tolerance: float = TOLERANCE) -> DataFrame:
    """All documents with `size` (bytes), `shard` (0 to shards - 1) and `slot`
    (gapless from 0 in each shard): columns doc (the input row), size, shard, slot.

    Equal texts share a shard, unless they outweigh a whole one together: such a group
    is parted by id over neighbouring shards, so that sizes stay near equal.  Only rows
    equal in both text and id cannot be parted.  Null texts count 8 bytes and as equal
    to empty ones, null ids are allowed.  With fewer documents than shards some shards
    stay empty.  Slots follow the id hash, which shuffles each shard.
    """
    h1, h2 = _place(F.col("doc").getField(text), F.col("doc").getField(ident))
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc", document_bytes(F.col("doc").getField(text)).alias("size"), h1.alias("h1"), h2.alias("h2"))
    keys = saved(rows.select("h1", "h2", "size"))
    ideal = (keys.agg(F.sum("size")).first()[0] or 0) / shards
    homes = heavy_texts(keys, shards, ideal)
    dealt = [h1 for *home, _ in homes for h1 in home]
    light = keys.where(~F.col("h1").isin(dealt)) if dealt else keys
    shard = F.lit(0)
    for a, b in splitters(light, [max(ideal - filled, 0.0) for *_, filled in homes], tolerance):
        shard = shard + F.when((F.col("h1") > a) | ((F.col("h1") == a) & (F.col("h2") > b)), 1).otherwise(0)
    for k, (*home, _) in enumerate(homes):
        if home:
            shard = F.when(F.col("h1").isin(home), k).otherwise(shard)

    # Slots are numbered in cells of a shard, so that no task sorts a whole shard.
    cells = min(MAX_CELLS, keys.count() // (shards * ROWS_PER_CELL) + 1)
    cell = F.expr(f"h2 div {(1 << 62) // cells + 1}L").cast("int")
    before = F.coalesce(F.sum("n").over(
        Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = (keys.select(shard.alias("shard"), cell.alias("cell")).groupBy("shard", "cell").agg(F.count("*").alias("n"))
               .select("shard", "cell", before.alias("before")))
    inside = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("h2", "h1"))
    placed = rows.select("doc", "size", "h1", "h2", shard.alias("shard"), cell.alias("cell")).withColumn("nth", inside)
    # At most shards * MAX_CELLS rows of three numbers are broadcast.
    return placed.join(F.broadcast(offsets), ["shard", "cell"]).select(
        "doc", "size", "shard", (F.col("before") + F.col("nth") - 1).cast("long").alias("slot"))
