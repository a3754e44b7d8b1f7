-- Close minus the previous close per symbol, in (ts, seq) order.
WITH d AS (SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT symbol, seq, ts, close,
       close - lag(close) OVER (PARTITION BY symbol ORDER BY ts, seq) AS price_change
FROM d
WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
