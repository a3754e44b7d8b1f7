-- Alerts raised where a condition begins to hold, over each symbol's non-late messages.
WITH RECURSIVE m AS (
  SELECT "partition", "offset" AS seq, decode("value") AS v FROM tick_messages
), j AS (
  SELECT "partition", seq, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS v FROM m
), d AS (
  SELECT "partition", seq, json_extract_string(v, '$.symbol') AS symbol,
         CASE WHEN json_type(v, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(json_extract(v, '$.timestamp') AS DOUBLE) END AS t,
         TRY_CAST(json_extract_string(v, '$.price') AS DOUBLE) AS price,
         TRY_CAST(json_extract_string(v, '$.open') AS DOUBLE) AS open,
         TRY_CAST(json_extract_string(v, '$.high') AS DOUBLE) AS high,
         TRY_CAST(json_extract_string(v, '$.low') AS DOUBLE) AS low,
         TRY_CAST(json_extract_string(v, '$.close') AS DOUBLE) AS close,
         TRY_CAST(json_extract_string(v, '$.volume') AS DOUBLE) AS volume
  FROM j
), c AS (
  SELECT *, CASE WHEN isfinite(t) AND t >= -62135596800 AND t < 253402300800 THEN make_timestamp(CAST(round(t * 1e6) AS BIGINT)) AT TIME ZONE 'UTC' END AS ts FROM d
), typed AS (
  SELECT "partition", seq, symbol, ts, price, open, high, low, close, volume,
         symbol IS NOT NULL AND ts IS NOT NULL AND coalesce(isfinite(close), false) AS is_valid
  FROM c
), v AS (
  SELECT *, coalesce(ts < max(ts) OVER (PARTITION BY symbol ORDER BY "partition", seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
  FROM typed WHERE is_valid
), n AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS pos FROM v WHERE NOT late
), r AS (
  SELECT symbol, pos, close AS es, close AS el FROM n WHERE pos = 1
  UNION ALL
  SELECT n.symbol, n.pos,
         CASE WHEN n.pos <= 12 THEN n.close ELSE (2.0 / 13) * n.close + (1 - 2.0 / 13) * r.es END,
         CASE WHEN n.pos <= 26 THEN n.close ELSE (2.0 / 27) * n.close + (1 - 2.0 / 27) * r.el END
  FROM r JOIN n ON n.symbol = r.symbol AND n.pos = r.pos + 1
), k AS (
  SELECT n."partition", n.seq, r.es AS ema_short, r.el AS ema_long, r.es - r.el AS macd,
         n.close - lag(n.close) OVER (PARTITION BY n.symbol ORDER BY n.pos) AS chg, n.pos, n.symbol, n.close
  FROM n JOIN r USING (symbol, pos)
), w AS (
  SELECT *,
    avg(CASE WHEN chg > 0 THEN chg ELSE 0.0 END) OVER f14 AS ag,
    avg(CASE WHEN chg < 0 THEN -chg ELSE 0.0 END) OVER f14 AS al,
    avg(close) OVER f20 AS bb_mid, stddev_samp(close) OVER f20 AS sd,
    avg(macd) OVER f9 AS macd_signal
  FROM k
  WINDOW f14 AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 14 PRECEDING AND CURRENT ROW),
         f20 AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
         f9 AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
), x AS (
  SELECT v."partition", v.seq, v.symbol, v.ts, v.close, v.late, v.price, v.open, v.high, v.low, v.volume,
         100.0 - 100.0 / (1.0 + w.ag / nullif(w.al, 0.0)) AS rsi,
         w.bb_mid + 2 * w.sd AS bb_high, w.bb_mid - 2 * w.sd AS bb_low, w.bb_mid,
         w.ema_short, w.ema_long, w.macd, w.macd_signal, w.macd - w.macd_signal AS macd_hist
  FROM v LEFT JOIN w ON w."partition" = v."partition" AND w.seq = v.seq
), s AS (
  SELECT *, CASE WHEN abs(macd_hist) <= 1e-9 * greatest(1.0, abs(close)) THEN 0 ELSE sign(macd_hist) END AS side,
         coalesce(round(rsi, 6) > 70, false) AS overbought, coalesce(round(rsi, 6) < 30, false) AS oversold,
         coalesce(close - bb_high > 1e-9 * abs(close), false) AS above_band,
         coalesce(bb_low - close > 1e-9 * abs(close), false) AS below_band
  FROM x WHERE NOT late
), p AS (
  SELECT *, lag(side) OVER o AS was_side, lag(overbought) OVER o AS was_overbought, lag(oversold) OVER o AS was_oversold,
         lag(above_band) OVER o AS was_above, lag(below_band) OVER o AS was_below
  FROM s WINDOW o AS (PARTITION BY symbol ORDER BY "partition", seq)
), a AS (
  SELECT *, 'overbought' AS alert FROM p WHERE overbought AND NOT was_overbought
  UNION ALL SELECT *, 'oversold' FROM p WHERE oversold AND NOT was_oversold
  UNION ALL SELECT *, 'above_band' FROM p WHERE above_band AND NOT was_above
  UNION ALL SELECT *, 'below_band' FROM p WHERE below_band AND NOT was_below
  UNION ALL SELECT *, 'bullish' FROM p WHERE side > 0 AND was_side <= 0
  UNION ALL SELECT *, 'bearish' FROM p WHERE side < 0 AND was_side >= 0
)
SELECT "partition", seq, alert, symbol, ts, close FROM a
