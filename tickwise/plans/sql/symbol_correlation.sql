-- Pearson correlation of hourly log returns of every pair of symbols over their common hours.
WITH d AS (
  SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1
), v AS (
  SELECT * FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
), h AS (
  SELECT symbol, floor(epoch_us(ts) / 3600000000) AS hour, arg_max(close, (ts, seq)) AS close
  FROM v WHERE close > 0 GROUP BY ALL
), r AS (
  SELECT h.symbol, h.hour, ln(h.close / p.close) AS ret FROM h JOIN h p ON p.symbol = h.symbol AND p.hour = h.hour - 1
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_hours,
       CASE WHEN count(*) > 1 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS correlation
FROM r a JOIN r b ON a.hour = b.hour AND a.symbol < b.symbol
GROUP BY ALL
