"""Corpus jobs over stored tables.  Each takes `(spark, root)`, where `root` holds
the tables `documents`, `pages`, `embeddings`, `benchmark` and `labels` as Parquet, and
reads them whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (balltree, bpe, extract, importance, interactions, licenses, lines, mixing, neardup, passages,
                          quality, shards, warc)
from tickwise.llm.common import table
from tickwise.session import work_dir

SHARDS = 24


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text without lines that stand on many sites."""
    cleaned = lines.without_boilerplate(table(spark, root, "documents"))
    return cleaned.select("doc.doc_id", "text", "n_lines", "n_removed")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in each document, with the licence stated most closely."""
    docs = table(spark, root, "documents").select("doc_id", licenses.notices(F.col("text")).alias("notices"))
    best = F.array_max(F.transform("notices", lambda x: F.struct(x["dice"], x["n_words"], x["license"])))
    return docs.select("doc_id", best["license"].alias("license"), F.size("notices").alias("n_notices"), "notices")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    pages = table(spark, root, "pages").select("page_id", "url", extract.extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measurements, failed rules and the verdict of the policy."""
    rows = quality.ledger(table(spark, root, "documents"))
    failures = F.col("failures")
    return rows.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.BASE_POLICY.keeps(failures)).alias("base_failed"),
        quality.DEFAULT_POLICY.keeps(failures).alias("kept"), "failures", "n_lines", "n_capitals")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The place of each document in SHARDS shards of near-equal bytes."""
    placed = shards.into_shards(table(spark, root, "documents"), SHARDS)
    return placed.select(
        "doc.doc_id", "size", F.crc32(F.coalesce("doc.text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    mixed = mixing.mix(table(spark, root, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near-duplicates, named by its smallest doc_id."""
    return neardup.duplicate_groups(table(spark, root, "documents")).select("doc.doc_id", F.col("group").alias("class_id"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the bytes they decode to."""
    docs = table(spark, root, "documents").select("doc_id", bpe.coded(spark, F.col("text")).alias("c"))
    return docs.select("doc_id", bpe.token_count(F.col("c.ids")).alias("n_tokens"), F.sha2("c.ids", 256).alias("ids_sha256"),
                       F.sha2("c.decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product of
    components in whole steps of 1/256."""
    def step(x):
        scaled = x.cast("double") * 256
        return F.when(F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")).otherwise(scaled)

    vectors = table(spark, root, "embeddings").select("vec_id", F.transform("embedding", step).alias("embedding"))
    found = balltree.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page and list the records read back from the archives."""
    folder = warc.new_archive_folder(work_dir(spark))
    warc.write_archives(table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by its likeness to the benchmark, and draw a tenth."""
    drawn = importance.resampled(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank", "n_words")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove in every order of applying them, for each source."""
    def labelled(name: str):
        return F.max(F.coalesce(F.col(name) == 1, F.lit(False))).alias(name)

    labels = table(spark, root, "labels").groupBy(F.col("doc_id").alias("id")).agg(labelled("quality"), labelled("toxic"))
    rows = interactions.failures(table(spark, root, "documents")).join(labels, "id", "left")
    good, toxic = (F.coalesce(name, F.lit(False)) for name in ("quality", "toxic"))
    steps = interactions.audit(rows.select("part", "fails", good.alias("good"), toxic.alias("toxic")))
    return steps.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                        "toxic_lost", "shapley")


def first_passages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's digest after passages that stand in earlier documents are removed."""
    cut = passages.without_repeats(table(spark, root, "documents"))
    gone = F.aggregate("removed", F.lit(0), lambda total, x: total + x["end"] - x["start"])
    return cut.select("doc.doc_id", "n_words", gone.cast("long").alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))
