"""Batch jobs: written tables, side outputs, re-runs and publish order."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import close_to
from tests.test_indicators import brute_force
from tickwise.cli import main as cli_main
from tickwise.plans import forecasts, ingest, jobs


def test_backfill_rerun_overwrites(spark, scratch):
    root = data_dir("sf0.001")
    first = jobs.indicator_backfill_job(spark, root, out=f"{scratch}/bf")
    n = first.count()
    first_days = {r.day for r in first.select("day").distinct().collect()}
    again = jobs.indicator_backfill_job(spark, root, out=f"{scratch}/bf")
    assert again.count() == n == again.select("seq").distinct().count()
    invalid = spark.read.parquet(f"{scratch}/bf/invalid")
    assert invalid.filter(F.col("ts").isNotNull() & F.col("close").isNotNull()
                          & ~F.isnan("close") & (F.abs("close") < float("inf"))).count() == 0
    days = {r.day for r in spark.read.parquet(f"{scratch}/bf/records").select("day").distinct().collect()}
    assert days == first_days


def test_forecast_backfill_has_model_and_day(spark, scratch):
    out = jobs.forecast_backfill_job(spark, data_dir("sf0.001"), out=f"{scratch}/fb")
    assert out.count() == forecasts.forecast(spark, data_dir("sf0.001")).count()
    assert out.filter(F.col("model_id").isNull()).count() == 0


def test_side_outputs_are_written(spark, scratch):
    root = data_dir("sf0.001")
    kept = forecasts.supported_symbols(spark, root, dropped_path=f"{scratch}/dropped")
    dropped = spark.read.parquet(f"{scratch}/dropped")
    assert kept.count() + dropped.count() == forecasts.distinct_history(spark, root).count()
    acc = ingest.response_filter(spark, root, rejects_path=f"{scratch}/rejects")
    assert acc.count() + spark.read.parquet(f"{scratch}/rejects").count() == 160
    summary = jobs.dashboard_refresh_job(spark, root, out=f"{scratch}/dash")
    assert summary.count() > 0
    assert spark.read.parquet(f"{scratch}/dash/chart_series").count() > 0
    assert spark.read.parquet(f"{scratch}/dash/price_envelope").count() > 0


def test_published_messages_keep_fetch_order_per_symbol(spark, scratch):
    out = jobs.quote_publish_job(spark, data_dir("sf0.01"), out=f"{scratch}/pub")
    files = (spark.read.parquet(f"{scratch}/pub/topic")
             .withColumn("_file", F.input_file_name())
             .withColumn("_row", F.monotonically_increasing_id()))
    # Read back in file-name order then row order, fetch times never go back within a symbol.
    w = Window.partitionBy("key").orderBy("_file", "_row")
    back = files.withColumn("_prev", F.lag("fetched_at").over(w)).filter(F.col("_prev") > F.col("fetched_at"))
    assert back.count() == 0
    assert spark.read.parquet(f"{scratch}/pub/rejects").count() + out.count() == 1600


def test_command_line_runs_a_job(spark, scratch):
    cli_main(["tick-landing", "--root", data_dir("sf0.001"), "--out", f"{scratch}/land"])
    assert spark.read.parquet(f"{scratch}/land/ticks").count() > 0


def test_command_line_stream_jobs_run_once(spark, scratch):
    root = data_dir("sf0.001")
    topic = f"{root}/tick_messages.parquet"
    for job in ("indicator-stream", "forecast-stream", "summary-stream", "results-upsert", "landing-stream", "alert-stream",
                "bars-stream"):
        cli_main([job, "--root", root, "--topic-files", topic, "--out", f"{scratch}/{job}", "--once"])
    assert spark.read.parquet(f"{scratch}/indicator-stream/records").count() > 0
    assert spark.read.parquet(f"{scratch}/forecast-stream/records").count() > 0
    assert spark.read.parquet(f"{scratch}/summary-stream/summary").count() > 0
    assert spark.read.parquet(f"{scratch}/results-upsert/table").count() > 0
    assert spark.read.parquet(f"{scratch}/landing-stream/ticks").count() > 0
    assert spark.read.parquet(f"{scratch}/bars-stream/bars").count() > 0
    assert spark.read.parquet(f"{scratch}/alert-stream/alerts").count() > 0


def test_live_feed_is_the_same_after_a_stop(spark, scratch, monkeypatch):
    root = data_dir("sf0.001")
    whole = sorted(map(str, jobs.live_feed_job(spark, root, parts=1).collect()))
    publish, calls = jobs.publish_quotes, []

    def stops_once(*args, **options):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("stopped")
        return publish(*args, **options)

    monkeypatch.setattr(jobs, "publish_quotes", stops_once)
    with pytest.raises(OSError):
        jobs.live_feed_job(spark, root, f"{scratch}/live", parts=3)
    assert sorted(map(str, jobs.live_feed_job(spark, root, f"{scratch}/live", parts=3).collect())) == whole
    polled = jobs.quote_poll_job(spark, root).filter("symbol IS NOT NULL AND ts IS NOT NULL AND close < double('Infinity')").collect()
    assert len(whole) == len(polled)
    live = {r.response_id: r for r in spark.read.parquet(f"{scratch}/live/results").collect()}
    series = {}
    for r in sorted(polled, key=lambda r: (r.ts, r.response_id)):
        series.setdefault(r.symbol, []).append(r)
    for rows in series.values():
        for r, (rsi, mid, *_) in zip(rows, brute_force([x.close for x in rows], 14, 20, 12, 26, 9)):
            assert close_to(live[r.response_id].rsi, rsi) and close_to(live[r.response_id].bb_mid, mid)
