-- Ticks whose close lies strictly outside the 20-period, 2-deviation bands.
WITH d AS (SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1),
b AS (
  SELECT symbol, seq, ts, close, avg(close) OVER w AS mid, stddev_samp(close) OVER w AS sd
  FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
  WINDOW w AS (PARTITION BY symbol ORDER BY ts, seq ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
),
e AS (SELECT symbol, seq, ts, close, mid - 2 * sd AS bb_low, mid + 2 * sd AS bb_high FROM b)
SELECT symbol, seq, ts, close, bb_low, bb_high,
       CASE WHEN close > bb_high THEN 'above' ELSE 'below' END AS side
FROM e WHERE close > bb_high OR close < bb_low
