"""Queries over the relay store of posted records that the dashboard reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import dashboard as D
from tickwise.sources import tables

# The dashboard's default selection in its symbol drop-down.
DEFAULT_SYMBOL = "BTCUSDT"

SCAN_COLUMNS = ("record_id", "received_at", "kind", "symbol", "timestamp", "ts") + D.RECORD_NUMBERS


def results_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed indicator and forecast rows from the posted records."""
    return D.results_scan(tables.published_records(spark, root)).select(*SCAN_COLUMNS)


def symbol_select(spark: SparkSession, root: str, symbol: str = DEFAULT_SYMBOL,
                  fallback: bool = True) -> DataFrame:
    """One symbol's records, or every record when the symbol is absent."""
    return (D.symbol_select(results_scan(spark, root), symbol, fallback)
            .select("record_id", "kind", "symbol", "ts", "price"))


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Long-format values of the dashboard's twelve chart series."""
    return D.chart_series(results_scan(spark, root))
