-- Full MACD (12/26/9): line, plain-mean signal and histogram.
WITH RECURSIVE d AS (
  SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1
), v AS (
  SELECT symbol, seq, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS pos
  FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
), r AS (
  SELECT symbol, pos, close AS es, close AS el FROM v WHERE pos = 1
  UNION ALL
  SELECT v.symbol, v.pos,
         CASE WHEN v.pos <= 12 THEN v.close ELSE (2.0 / 13) * v.close + (1 - 2.0 / 13) * r.es END,
         CASE WHEN v.pos <= 26 THEN v.close ELSE (2.0 / 27) * v.close + (1 - 2.0 / 27) * r.el END
  FROM r JOIN v ON v.symbol = r.symbol AND v.pos = r.pos + 1
), m AS (SELECT v.symbol, v.seq, v.ts, v.close, v.pos, r.es - r.el AS macd FROM v JOIN r USING (symbol, pos)),
s AS (
  SELECT *, avg(macd) OVER (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS macd_signal
  FROM m
)
SELECT symbol, seq, ts, close, macd, macd_signal, macd - macd_signal AS macd_hist FROM s
