-- Event-order ordinal and warm-up flag (period 14) of valid distinct ticks.
WITH d AS (SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1),
o AS (
  SELECT symbol, seq, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS ordinal
  FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
)
SELECT symbol, seq, ordinal, ordinal <= 14 AS warmup FROM o
