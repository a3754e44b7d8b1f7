-- Change split into gain and loss; both 0 on a symbol's first tick.
WITH d AS (SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1),
c AS (
  SELECT symbol, seq, close - lag(close) OVER (PARTITION BY symbol ORDER BY ts, seq) AS price_change
  FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
)
SELECT symbol, seq, price_change,
       CASE WHEN price_change > 0 THEN price_change ELSE 0.0 END AS gain,
       CASE WHEN price_change < 0 THEN -price_change ELSE 0.0 END AS loss
FROM c
