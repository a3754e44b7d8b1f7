"""What signals and forecasts were worth, judged by the ticks that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.features import minmax_inverse, minmax_range, minmax_scaled
from tickwise.operators import indicators as I
from tickwise.operators import series as S
from tickwise.operators.recurrent import each_network_group
from tickwise.operators.summary import event_order

HELD = ("seq", "ts", "close", "direction")


def crossover_positions(crossovers: DataFrame) -> DataFrame:
    """One row per position of a trader who buys at a bullish crossover if nothing is held
    and sells at the next bearish one: entry_seq, symbol, entry_ts, entry_price, exit_seq,
    exit_ts, exit_price and return_pct.  A symbol's last position may still be held."""
    events = I.with_previous(crossovers.select("symbol", *HELD), ("direction",))
    # Of several crossovers in one direction only the first changes what is held.
    turns = events.filter(~F.col("direction").eqNullSafe(F.col("prev_direction"))).select("symbol", *HELD)
    legs = I.with_previous(turns, HELD).filter("direction = 'bearish' AND prev_direction = 'bullish'").select(
        F.col("prev_seq").alias("entry_seq"), "symbol", F.col("prev_ts").alias("entry_ts"), F.col("prev_close").alias("entry_price"),
        F.col("seq").alias("exit_seq"), F.col("ts").alias("exit_ts"), F.col("close").alias("exit_price"))
    last = turns.groupBy("symbol").agg(*[F.max_by(c, event_order()).alias(c) for c in HELD]).filter("direction = 'bullish'")
    held = last.select(F.col("seq").alias("entry_seq"), "symbol", F.col("ts").alias("entry_ts"), F.col("close").alias("entry_price"),
                       F.lit(None).cast("long").alias("exit_seq"), F.lit(None).cast("timestamp").alias("exit_ts"),
                       F.lit(None).cast("double").alias("exit_price"))
    gain = F.try_divide(F.lit(100.0) * (F.col("exit_price") - F.col("entry_price")), F.col("entry_price"))
    return legs.unionByName(held).withColumn("return_pct", gain)


def _miss_pct(predicted: str, actual: str):
    return F.try_divide(F.lit(100.0) * F.abs(F.col(predicted) - F.col(actual)), F.abs(F.col(actual)))


def forecast_skill(scored: DataFrame) -> DataFrame:
    """Per symbol, the mean error of forecasts against the next tick's close, and that of
    repeating the tick's own close; skill is the share of the latter that forecasts save."""
    rows = I.with_previous(scored, ("predicted_price", "close")).filter(
        F.col("prev_predicted_price").isNotNull() & (F.col("close") != 0))
    means = rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_forecasts"),
                                       F.avg(_miss_pct("prev_predicted_price", "close")).alias("model_error_pct"),
                                       F.avg(_miss_pct("prev_close", "close")).alias("naive_error_pct"))
    return means.withColumn("skill", F.lit(1.0) - F.try_divide("model_error_pct", "naive_error_pct"))


def next_close_forecasts(ticks: DataFrame, models: DataFrame, networks: DataFrame) -> DataFrame:
    """Each symbol's network applied to its last three closes at every tick, and the close
    that followed: seq, symbol, ts, close, predicted_close, next_seq, next_close, error_pct.
    The last tick of a symbol has a forecast that nothing is held against."""
    rows = I.with_lags(ticks, 3, ("seq", "ts", "close"))
    length = rows.groupBy("symbol").agg(F.max(S.POS).alias("_n"))

    def made(shift: int, following: bool):
        # The tick `shift` rows back, with the closes up to it and the tick after it.
        name = lambda c, k: F.col(f"{c}_{k}" if k else c)
        after = (F.col("seq"), F.col("close")) if following else (F.lit(None).cast("long"), F.lit(None).cast("double"))
        return F.when(name("close", shift + 2).isNotNull(), F.struct(
            name("seq", shift).alias("seq"), name("ts", shift).alias("ts"), name("close", shift).alias("close"),
            F.array(*[name("close", shift + k) for k in (2, 1, 0)]).alias("features"),
            after[0].alias("next_seq"), after[1].alias("next_close")))

    last = F.when(F.col(S.POS) == F.col("_n"), made(0, False))
    known = rows.join(length, "symbol").select("symbol", F.explode(F.array_compact(F.array(made(1, True), last))).alias("t")).select("symbol", "t.*")

    def scored(some_models: DataFrame, scorer) -> DataFrame:
        low, spread = minmax_range("features")
        routed = known.join(some_models.select("symbol", "model_id"), "symbol")
        output = scorer(F.col("model_id"), minmax_scaled("features", low, spread))
        return routed.withColumn("predicted_close", minmax_inverse(output, low, spread))

    out = each_network_group(models, networks, scored)
    return out.withColumn("error_pct", _miss_pct("predicted_close", "next_close")).select(
        "seq", "symbol", "ts", "close", "predicted_close", "next_seq", "next_close", "error_pct")


def latest_ticks_at(quotes: DataFrame, ticks: DataFrame, rows_per_block: int = S.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each quote (symbol, fetched_at and others) with the latest valid tick of its symbol at
    that moment: seq, ts and close, NULL if there was none.

    Quotes and ticks are numbered in one order of time, ticks first.  The latest tick is then
    a running maximum, taken inside blocks of positions and over the blocks before them."""
    tick = F.struct("ts", "seq", "close")
    known = S.valid_ticks(ticks).select("symbol", "seq", "ts", "close").distinct()
    both = known.select("symbol", F.col("ts").alias("at"), F.lit(0).alias("kind"), F.col("seq").alias("tie"), tick.alias("tick"),
                        F.lit(None).cast(quotes.schema.simpleString()).alias("quote")).unionByName(
        quotes.select("symbol", F.col("fetched_at").alias("at"), F.lit(1).alias("kind"), F.col("response_id").alias("tie"),
                      F.lit(None).cast("struct<ts:timestamp,seq:bigint,close:double>").alias("tick"), F.struct(*quotes.columns).alias("quote")))
    placed, _ = S.sorted_positions(both, ["symbol"], ["at", "kind", "tie"])
    placed = placed.withColumn("block", F.floor(F.col(S.POS) / rows_per_block))
    inside = S.Window.partitionBy("symbol", "block").orderBy(S.POS)
    earlier = S.Window.partitionBy("symbol").orderBy("block").rowsBetween(S.Window.unboundedPreceding, -1)
    blocks = placed.groupBy("symbol", "block").agg(F.max("tick").alias("last")).withColumn("before", F.max("last").over(earlier)).drop("last")
    found = placed.withColumn("running", F.max("tick").over(inside)).filter("kind = 1").join(blocks, ["symbol", "block"])
    return found.withColumn("tick", F.coalesce("running", "before")).select("quote.*", "tick.seq", "tick.ts", "tick.close")
