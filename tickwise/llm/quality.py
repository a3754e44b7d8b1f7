"""Quality rules kept as a ledger: every rule is evaluated once per document and
its outcome stored as one bit, beside the measurements.  Policies are bit masks
over that ledger, so changing a policy, or asking what a rule costs, never reads
the texts again."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import BLANKS, words

MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"
SHORT_LIST = 200


def _fails(name: str) -> Column:
    n = F.col("n_words")
    return {
        "few_words": n < MIN_WORDS,
        "repeated_phrases": 100 * F.col("n_repeat_words") > 50 * n,
        "symbols": 100 * F.col("n_symbols") > 10 * n,
        "repeated_lines": (F.col("n_dup_lines") >= 3) & (100 * F.col("n_dup_lines") > 30 * F.col("n_lines")),
        "capitals": 100 * F.col("n_capitals") > 50 * F.col("word_chars"),
        "word_length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 20 * n),
    }[name]


# Position in this list is the rule's bit; append new rules, never reorder.
RULES = ("few_words", "repeated_phrases", "symbols", "repeated_lines", "capitals", "word_length")
BASE_RULES = ("few_words", "repeated_phrases")


def mask(*rules: str) -> int:
    return sum(1 << RULES.index(r) for r in rules)


@dataclass(frozen=True)
class Policy:
    """A version of what rejects a document: any failed rule in `rules`."""

    version: str
    rules: tuple[str, ...]

    def keeps(self, failures: Column) -> Column:
        return failures.bitwiseAND(F.lit(mask(*self.rules)).cast("long")) == 0


BASE_POLICY = Policy("base", BASE_RULES)
DEFAULT_POLICY = Policy("2", RULES)


def _repeated_words(df: DataFrame) -> DataFrame:
    """Replace `phrases`, the hashes of a text's three-word phrases in order, by
    `n_repeat_words`, the words inside phrases that occur twice or more.

    Most texts repeat few phrases, which are looked up in a short list.  Texts
    that repeat many sort their phrases instead, so no text takes quadratic time.
    """
    df = df.withColumn("ordered", F.sort_array("phrases"))
    df = df.withColumn("twice", F.array_distinct(
        F.filter("ordered", lambda x, i: (i > 0) & (F.get("ordered", i - 1) == x)))).drop("ordered")
    places = F.sequence(F.lit(0), F.size("phrases") - 1)
    df = df.withColumn("by_phrase", F.when(F.size("twice") > SHORT_LIST, F.sort_array(
        F.arrays_zip(F.col("phrases").alias("h"), places.alias("at")))))
    listed = F.filter(places, lambda i: F.array_contains("twice", F.get("phrases", i)))
    neighbours = F.transform(F.filter("by_phrase", lambda x, i: (
        F.coalesce(F.get("by_phrase", i - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("by_phrase", i + 1)["h"] == x["h"], F.lit(False)))), lambda x: x["at"])
    df = df.withColumn("starts", F.when(F.size("twice") == 0, F.array().cast("array<int>"))
                       .when(F.size("twice") <= SHORT_LIST, listed).otherwise(neighbours))
    covered = F.size(F.array_distinct(F.concat(
        "starts", F.transform("starts", lambda i: i + 1), F.transform("starts", lambda i: i + 2))))
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "phrases", "twice", "by_phrase", "starts")


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: `doc` (all input columns, as a struct), the
    measurements and `failures`, the bits of the rules that it fails.

    Measurements are n_words, word_chars (code points in words), n_symbols,
    n_lines (lines holding a word), n_dup_lines (those equal to an earlier one),
    n_repeat_words (words inside a three-word phrase that occurs twice or more)
    and n_capitals.  A null text measures as an empty one, which fails
    `few_words`; repeated rows are measured each.
    """
    whole = F.coalesce(F.col("doc").getField(text), F.lit(""))
    df = docs.select(F.struct("*").alias("doc")).select("doc", whole.alias("txt"))
    df = df.select("doc", "txt", words(F.col("txt")).alias("w"),
                   F.filter(F.split("txt", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("lines"))
    df = df.select(
        "doc",
        F.size("w").cast("long").alias("n_words"),
        F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("txt", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("txt", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.when(F.size("w") > 3, F.transform(
            F.sequence(F.lit(0), F.size("w") - 3),
            lambda i: F.xxhash64(F.get("w", i), F.get("w", i + 1), F.get("w", i + 2)))).alias("phrases"))
    df = _repeated_words(df)
    bits = [F.when(_fails(r), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, r in enumerate(RULES)]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return df.withColumn("failures", total)


def apply_policy(docs: DataFrame, policy: Policy = DEFAULT_POLICY, text: str = "text") -> DataFrame:
    """The documents that pass `policy`, with their own columns only."""
    # A filter would be moved below the measurements, which it would then repeat
    # within its condition; a row for each kept document stays above them.
    once = F.when(policy.keeps(F.col("failures")), F.array(F.lit(1))).otherwise(F.array().cast("array<int>"))
    return ledger(docs, text).select("doc", F.explode(once)).select("doc.*")


def ablation(rows: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each rule of `policy` costs: documents that fail it, and documents
    that fail nothing else, so that dropping the rule would keep them.

    Documents are first counted per distinct bit mask, so at most 2^rules small
    rows are compared with the rules.  No documents: every count is 0.
    """
    masks = rows.groupBy((F.col("failures").bitwiseAND(F.lit(mask(*policy.rules)))).alias("bits")).count()
    sums = [c for r in policy.rules for c in (
        F.sum(F.when(F.col("bits").bitwiseAND(F.lit(mask(r))) != 0, F.col("count"))).alias(f"{r}_failed"),
        F.sum(F.when(F.col("bits") == mask(r), F.col("count"))).alias(f"{r}_only"))]
    one = masks.agg(*sums)
    per_rule = F.explode(F.array(*[F.struct(
        F.lit(policy.version).alias("policy"), F.lit(r).alias("rule"),
        F.coalesce(f"{r}_failed", F.lit(0)).alias("n_failed"),
        F.coalesce(f"{r}_only", F.lit(0)).alias("n_kept_without")) for r in policy.rules]))
    return one.select(per_rule.alias("r")).select("r.*")
