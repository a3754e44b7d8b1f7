"""From raw documents to token ids: filter, clean, deduplicate, mix and encode.

Every stage takes `(spark, docs, root)` and works on all that the stage before kept.
Stages but the last return documents with the columns that they came with.

    python corpus_pipeline.py /data/corpus /data/tokens
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import bpe, lines, mixing, neardup, quality
from tickwise.llm.common import TEXT_ROWS, stored, table
from tickwise.session import build_session, work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality.apply_policy(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines that stand on many sites out of the texts."""
    cleaned = lines.without_boilerplate(docs)
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(doc.alias("doc")).select("doc.*")


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return neardup.one_of_each(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.take(mixing.mix(docs, whole=True))


def tokenization(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    rows = docs.select("doc_id", "source", "text", bpe.coded(spark, F.col("text")).alias("c"))
    same = F.col("c.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return stored(rows.select("doc_id", "source", bpe.token_count(F.col("c.ids")).alias("n_tokens"),
                              F.col("c.ids").alias("token_ids"), same.alias("decodes")), TEXT_ROWS)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table `documents`; each result is written to the work
    folder and read again, so a lost executor repeats one stage at most."""
    docs = table(spark, root, "documents")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
