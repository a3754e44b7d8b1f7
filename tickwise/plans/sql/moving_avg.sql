-- Trailing mean of close over 21 ticks (period 20).
WITH d AS (SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT symbol, seq,
       avg(close) OVER (PARTITION BY symbol ORDER BY ts, seq ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS moving_avg
FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
