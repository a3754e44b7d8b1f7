-- Consecutive valid ticks of a symbol more than an hour apart in event order.
WITH d AS (SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1),
v AS (
  SELECT symbol, seq, ts, lag(ts) OVER (PARTITION BY symbol ORDER BY ts, seq) AS prev_ts
  FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
)
SELECT symbol, seq, prev_ts AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS gap_seconds
FROM v WHERE (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 > 3600
