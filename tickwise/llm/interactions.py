"""How filters interact: what each one removes, in every order of applying them.

Documents with the same failures are alike, so they are counted once by the set of
filters that they fail; all orders are worked out from those counts."""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import saved
from tickwise.llm.termmatrix import matrix, row_totals

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = r"[#$%&*|]"


def failures(docs: DataFrame, text: str = "text", ident: str = "doc_id", part: str = "source") -> DataFrame:
    """Which of the five filters each document fails: id, part and fails, the bits of

    A  under 200 words, B  under 50 % distinct words, C  over 2 % capitals A-Z,
    D  a symbol of #$%&*|, E  the same text as a document with a smaller id.

    Null texts count as empty ones, which fail A, and E after the first.  A null part is
    the empty string.  A document without an id is never a later copy nor makes one.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    doc = F.struct(
        F.col(ident).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(body, 256)).alias("digest"),
        (100 * F.regexp_count(body, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.char_length(body)).alias("capitals"),
        body.rlike(SYMBOLS).alias("symbols"))
    rows = saved(row_totals(matrix(docs.select(doc.alias("doc"), body.alias("text")))).select("doc.*", "n_words", "n_distinct"))
    # Saved, so that the join below can split a text that many documents share.
    copied = saved(rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    fails = [F.col("n_words") < MIN_WORDS, 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
             F.col("capitals"), F.col("symbols"), F.coalesce(F.col("id") > F.col("first"), F.lit(False))]
    bits = sum((F.when(f, F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(fails)), F.lit(0))
    return rows.join(copied, "digest", "left").select("id", "part", bits.cast("int").alias("fails"))


def audit(rows: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of `filters`, from a table of part, fails (a bit for each
    filter), good and toxic: a row for each part, filter_order and step.

    Counts are of documents: kept after the step, removed by it, redundant (they fail the
    filter but were gone before), unique_fails (they fail no other), good_lost and
    toxic_lost (removed and so labelled).  shapley is what the filter removes, summed over
    all orders; divided by their number it is the filter's fair share of all removals.
    """
    n = len(filters)
    cells = rows.groupBy("part", "fails").agg(*[F.sum(F.when(x, 1).otherwise(0)).alias(c) for c, x in (
        ("n", F.lit(True)), ("good", F.col("good")), ("toxic", F.col("toxic")))])
    fails, before, bit = F.col("fails"), F.col("before"), F.col("bit")
    # A filter after each set of others.
    cells = (cells.withColumn("bit", F.explode(F.array(*[F.lit(1 << i) for i in range(n)])))
             .withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << n) - 1)))).where(before.bitwiseAND(bit) == 0))
    there, hit = fails.bitwiseAND(before) == 0, fails.bitwiseAND(bit) != 0

    def total(which: Column, of: str = "n") -> Column:
        return F.sum(F.when(which, F.col(of)).otherwise(0))

    steps = cells.groupBy("part", "before", "bit").agg(
        total(there & ~hit).alias("kept"), total(there & hit).alias("removed"), total(~there & hit).alias("redundant"),
        total(fails == bit).alias("unique_fails"), total(there & hit, "good").alias("good_lost"), total(there & hit, "toxic").alias("toxic_lost"))
    orders = [("".join(filters[i] for i in p), k + 1, sum(1 << i for i in p[:k]), 1 << p[k], factorial(k) * factorial(n - 1 - k))
              for p in permutations(range(n)) for k in range(n)]
    orders = rows.sparkSession.createDataFrame(orders, "filter_order string, step int, before int, bit int, alike long")
    # `alike` orders apply the filter after the same others.
    once = orders.select("before", "bit", "alike").distinct()
    shapley = F.sum(F.col("removed") * F.col("alike")).over(Window.partitionBy("part", "bit"))
    steps = steps.join(F.broadcast(once), ["before", "bit"]).withColumn("shapley", shapley).drop("alike")
    return steps.join(F.broadcast(orders.drop("alike")), ["before", "bit"]).drop("before", "bit")
