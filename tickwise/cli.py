"""Run a tickwise job from the command line.

    python -m tickwise.cli indicator-stream --topic-files /landing/topic --out /shared/live
    python -m tickwise.cli indicator-stream --kafka broker:9092 --out /shared/live
    python -m tickwise.cli results-post --records /shared/live/records --post-to http://api/results --out /shared/posts
    python -m tickwise.cli quote-poll --root /data/market --quotes-url http://api/ticker --kafka broker:9092 --out /shared/polls
    python -m tickwise.cli indicator-backfill --root /data/market --out /shared/backfill

Stream jobs run until stopped (or, with --once, until the input available at
start is consumed) and resume from their checkpoints under --out.
"""

from __future__ import annotations

import argparse
import time
from functools import partial

from tickwise.operators import ingest
from tickwise.plans import analysis
from tickwise.plans import jobs as batch_jobs
from tickwise.plans.records import DEFAULT_SYMBOL
from tickwise.session import build_session
from tickwise.sources import tables
from tickwise.sources.http import http_poster
from tickwise.sources.quotes import http_transport
from tickwise.streaming import alerts, bars
from tickwise.streaming import jobs as stream_jobs
from tickwise.streaming.sources import kafka_stream, topic_files_stream

BATCH = {
    "indicator-backfill": batch_jobs.indicator_backfill_job,
    "forecast-backfill": batch_jobs.forecast_backfill_job,
    "tick-landing": batch_jobs.tick_landing_job,
    "quote-publish": batch_jobs.quote_publish_job,
    "dashboard-refresh": batch_jobs.dashboard_refresh_job,
    "crossover-backtest": analysis.crossover_backtest_job,
    "model-refit": analysis.model_refit_job,
    "next-price-forecast": analysis.next_price_forecast_job,
    "feed-reconciliation": analysis.feed_reconciliation_job,
}
STREAMS = ("results-post", "alert-stream", "bars-stream", "indicator-stream", "forecast-stream", "summary-stream", "results-upsert", "landing-stream")


def _messages(spark, args):
    if args.kafka:
        return kafka_stream(spark, args.kafka, args.topic, max_offsets_per_trigger=args.max_per_trigger)
    return topic_files_stream(spark, args.topic_files, args.max_files_per_trigger)


def _batch_options(args) -> dict:
    if args.job == "quote-publish":
        return {"kafka_servers": args.kafka, "topic": args.topic}
    return {"symbol": args.symbol} if args.job == "dashboard-refresh" else {}


def _poll_quotes(spark, args) -> None:
    """Poll all listed symbols again and again, each poll in its own folder."""
    while True:
        started = time.time()
        poll_id = int(started * 1000)
        batch_jobs.poll_quotes(tables.symbols(spark, args.root), partial(http_transport, args.quotes_url), poll_id,
                                  f"{args.out}/{poll_id}", args.kafka, args.topic)
        if args.once:
            return
        time.sleep(max(0.0, started + args.poll_seconds - time.time()))


def _start_stream(spark, args):
    trigger = {"availableNow": True} if args.once else {"processingTime": args.trigger}
    if args.job == "results-post":
        return [stream_jobs.post_records(spark, args.records, partial(http_poster, args.post_to),
                                         f"{args.out}/checkpoint", trigger)]
    msgs, out = _messages(spark, args), args.out
    if args.job == "indicator-stream":
        return stream_jobs.indicator_stream(msgs, f"{out}/records", f"{out}/quarantine", f"{out}/checkpoints",
                                            trigger=trigger)
    if args.job == "alert-stream":
        return [alerts.alert_stream(msgs, f"{out}/alerts", f"{out}/tail", f"{out}/checkpoint", trigger=trigger)]
    if args.job == "bars-stream":
        return [bars.ohlc_stream(msgs, f"{out}/bars", f"{out}/late", f"{out}/state", f"{out}/checkpoint", trigger=trigger)]
    if args.job == "landing-stream":
        return stream_jobs.tick_landing(msgs, f"{out}/ticks", f"{out}/quarantine", f"{out}/checkpoints", trigger)
    if args.job == "summary-stream":
        return [stream_jobs.summary_stream(msgs, f"{out}/summary", f"{out}/checkpoint", trigger)]
    models = tables.models(spark, args.root)
    if args.job == "forecast-stream":
        return stream_jobs.forecast_stream(msgs, models, f"{out}/records", f"{out}/unsupported",
                                           f"{out}/checkpoints", trigger)
    return [stream_jobs.results_upsert(msgs, models, f"{out}/table", f"{out}/checkpoint", trigger=trigger)]


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="tickwise")
    p.add_argument("job", choices=[*sorted(BATCH), "quote-poll", *STREAMS])
    p.add_argument("--root", help="folder of the stored tables")
    p.add_argument("--out", required=True, help="folder for the job's tables and checkpoints")
    p.add_argument("--kafka", help="Kafka bootstrap servers to read from or publish to")
    p.add_argument("--topic", default=ingest.DEFAULT_TOPIC)
    p.add_argument("--symbol", default=DEFAULT_SYMBOL, help="dashboard-refresh: the symbol to show")
    p.add_argument("--quotes-url", help="quote-poll: answers ?symbol=... with a quote")
    p.add_argument("--poll-seconds", type=float, default=1.0, help="quote-poll: time from one poll to the next")
    p.add_argument("--records", help="results-post: the table whose new rows are posted")
    p.add_argument("--post-to", help="results-post: address that takes each row as JSON")
    p.add_argument("--topic-files", help="folder of landed topic files for stream jobs")
    p.add_argument("--max-per-trigger", type=int, default=500_000)
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--trigger", default="10 seconds")
    p.add_argument("--once", action="store_true", help="consume what is available, then stop")
    p.add_argument("--master", default=None)
    args = p.parse_args(argv)
    spark = build_session(f"tickwise-{args.job}", master=args.master)
    if args.job in BATCH:
        BATCH[args.job](spark, args.root, out=args.out, **_batch_options(args)).write.format("noop").mode("overwrite").save()
        return
    if args.job == "quote-poll":
        _poll_quotes(spark, args)
        return
    queries = _start_stream(spark, args)
    for q in queries:
        q.awaitTermination()


if __name__ == "__main__":
    main()
