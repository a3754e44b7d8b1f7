-- One-minute candlesticks per symbol from ticks with symbol, time and a finite price.
WITH t AS (
  SELECT *, make_timestamp(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60000000) AT TIME ZONE 'UTC' AS bar_start
  FROM tick_history WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price)
)
SELECT symbol, bar_start, arg_min(price, (ts, seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, seq)) AS close,
       arg_max(volume, (ts, seq)) FILTER (WHERE isfinite(volume)) AS volume,
       count(DISTINCT seq) AS n_ticks
FROM t GROUP BY symbol, bar_start
