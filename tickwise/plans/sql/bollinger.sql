-- Bollinger Bands: trailing 21-tick mean of close +/- 2 sample standard deviations.
WITH d AS (SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1),
b AS (
  SELECT symbol, seq, ts, close, avg(close) OVER w AS bb_mid, stddev_samp(close) OVER w AS sd
  FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
  WINDOW w AS (PARTITION BY symbol ORDER BY ts, seq ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
)
SELECT symbol, seq, ts, close, bb_mid, bb_mid + 2 * sd AS bb_high, bb_mid - 2 * sd AS bb_low FROM b
