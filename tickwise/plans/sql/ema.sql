-- EMA(12) of close by recursion over positions; unusable closes get NULL and no position.
WITH RECURSIVE d AS (
  SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1
), v AS (
  SELECT symbol, seq, close, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS pos
  FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
), r AS (
  SELECT symbol, pos, close AS e FROM v WHERE pos = 1
  UNION ALL
  SELECT v.symbol, v.pos,
         CASE WHEN v.pos <= 12 THEN v.close ELSE (2.0 / 13) * v.close + (1 - 2.0 / 13) * r.e END
  FROM r JOIN v ON v.symbol = r.symbol AND v.pos = r.pos + 1
)
SELECT v.symbol, v.seq, v.close, r.e AS ema FROM v JOIN r USING (symbol, pos)
UNION ALL
SELECT symbol, seq, close, NULL AS ema FROM d
WHERE symbol IS NOT NULL AND ts IS NOT NULL AND NOT coalesce(isfinite(close), false)
