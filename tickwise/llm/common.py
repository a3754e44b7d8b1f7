"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.session import fresh_dir, work_dir

# Space, tab, line feed, vertical tab, form feed and carriage return part words.
BLANKS = " \t\n\x0b\f\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"
SMALL_ROWS = 100_000
TEXT_ROWS = 1000        # texts that a Python worker gets at a time
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def words(text: Column) -> Column:
    """Words of a text in order, as an array; a null or blank text has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, WORD_BREAK))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table `name` under `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@contextmanager
def _batches(spark: SparkSession, rows: int | None) -> Iterator[None]:
    """Pass `rows` rows to a Python worker at a time in what runs inside; None: as the session has it."""
    before = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, before if rows is None else str(rows))
    try:
        yield
    finally:
        spark.conf.set(ARROW_ROWS, before)


def saved(df: DataFrame, batch_rows: int | None = None) -> DataFrame:
    """`df` written once to the cluster's checkpoint folder, without lineage.

    `batch_rows` limits the rows that pass to a Python worker at a time, for long ones.
    """
    work_dir(df.sparkSession)
    with _batches(df.sparkSession, batch_rows):
        return df.checkpoint()


def stored(df: DataFrame, batch_rows: int | None = None) -> DataFrame:
    """`df` written once as Parquet to the work folder; for rows with texts, which
    take several times the space in a checkpoint.  `batch_rows` as in ``saved``."""
    folder = fresh_dir(df.sparkSession, "rows")
    with _batches(df.sparkSession, batch_rows):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """`df`, marked for broadcast only if it has at most `max_rows` rows.

    A larger side is left to the planner, which then shuffles both.  `df` should
    be saved, since its rows are counted here.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
