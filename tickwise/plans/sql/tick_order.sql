-- Valid distinct ticks with their 1-based position in (ts, seq) order per symbol.
WITH d AS (SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT symbol, seq, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS pos
FROM d
WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
