-- Posted fields beside those recomputed from the stored tick that the post names.
WITH RECURSIVE p AS (
  SELECT record_id, received_at, seq,
         regexp_replace(payload, ':\s*(-?NaN|-?Infinity)(\s*[,}])', ': null\2', 'g') AS j
  FROM posted_results
), o AS (SELECT * FROM p WHERE json_valid(j) AND json_type(j) = 'OBJECT'),
scan AS (
SELECT record_id, received_at, seq,
       CASE WHEN json_exists(j, '$.predicted_price') THEN 'forecast' ELSE 'indicator' END AS kind,
       json_extract_string(j, '$.symbol') AS symbol,
       json_extract_string(j, '$.timestamp') AS timestamp,
       try_strptime(json_extract_string(j, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS ts,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(j, '$.open') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(j, '$.open') AS DOUBLE) END AS open,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(j, '$.high') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(j, '$.high') AS DOUBLE) END AS high,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(j, '$.low') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(j, '$.low') AS DOUBLE) END AS low,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(j, '$.close') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(j, '$.close') AS DOUBLE) END AS close,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(j, '$.volume') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(j, '$.volume') AS DOUBLE) END AS volume,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(j, '$.rsi') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(j, '$.rsi') AS DOUBLE) END AS rsi,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(j, '$.bb_high') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(j, '$.bb_high') AS DOUBLE) END AS bb_high,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(j, '$.bb_low') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(j, '$.bb_low') AS DOUBLE) END AS bb_low,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(j, '$.bb_mid') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(j, '$.bb_mid') AS DOUBLE) END AS bb_mid,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(j, '$.macd') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(j, '$.macd') AS DOUBLE) END AS macd,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(j, '$.macd_signal') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(j, '$.macd_signal') AS DOUBLE) END AS macd_signal,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(j, '$.macd_hist') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(j, '$.macd_hist') AS DOUBLE) END AS macd_hist,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(j, '$.predicted_price') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(j, '$.predicted_price') AS DOUBLE) END AS predicted_price
FROM o
), i AS (
WITH RECURSIVE d AS (
  SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1
), v AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS pos
  FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
), r AS (
  SELECT symbol, pos, close AS es, close AS el FROM v WHERE pos = 1
  UNION ALL
  SELECT v.symbol, v.pos,
         CASE WHEN v.pos <= 12 THEN v.close ELSE (2.0 / 13) * v.close + (1 - 2.0 / 13) * r.es END,
         CASE WHEN v.pos <= 26 THEN v.close ELSE (2.0 / 27) * v.close + (1 - 2.0 / 27) * r.el END
  FROM r JOIN v ON v.symbol = r.symbol AND v.pos = r.pos + 1
), c AS (
  SELECT v.*, r.es AS ema_short, r.el AS ema_long, r.es - r.el AS macd,
         v.close - lag(v.close) OVER (PARTITION BY v.symbol ORDER BY v.pos) AS chg
  FROM v JOIN r USING (symbol, pos)
), w AS (
  SELECT *,
    avg(CASE WHEN chg > 0 THEN chg ELSE 0.0 END) OVER f14 AS ag,
    avg(CASE WHEN chg < 0 THEN -chg ELSE 0.0 END) OVER f14 AS al,
    avg(close) OVER f20 AS bb_mid, stddev_samp(close) OVER f20 AS sd,
    avg(macd) OVER f9 AS macd_signal
  FROM c
  WINDOW f14 AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 14 PRECEDING AND CURRENT ROW),
         f20 AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
         f9 AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT symbol, seq, ts, price, open, high, low, close, volume,
       100.0 - 100.0 / (1.0 + ag / nullif(al, 0.0)) AS rsi,
       bb_mid + 2 * sd AS bb_high, bb_mid - 2 * sd AS bb_low, bb_mid,
       ema_short, ema_long, macd, macd_signal, macd - macd_signal AS macd_hist
FROM w
), f AS (
WITH t AS (
  SELECT *, isfinite(low) AND isfinite(close) AND isfinite(price) AS ok,
         least(low, close, price) AS mn,
         CASE WHEN greatest(low, close, price) - least(low, close, price) = 0 THEN 1.0
              ELSE greatest(low, close, price) - least(low, close, price) END AS r
  FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1
), f AS (
SELECT t.symbol, t.seq, t.ts, t.price, t.open, t.high, t.low, t.close, t.volume, m.model_id, t.mn, t.r,
       CASE WHEN coalesce(t.ok, false) THEN m.bias + m.weights[1] * (t.low - t.mn) / t.r
            + m.weights[2] * (t.close - t.mn) / t.r + m.weights[3] * (t.price - t.mn) / t.r END AS model_output
FROM t JOIN models m ON m.symbol = t.symbol
), p AS (
SELECT *, mn + r * model_output AS predicted_price,
       CASE WHEN price <> 0 AND model_output IS NOT NULL AND isfinite(price)
            THEN 100.0 * abs(price - (mn + r * model_output)) / price END AS error_pct
FROM f
)
SELECT symbol, price, volume, open, high, low, close, strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') AS timestamp,
       predicted_price, seq, ts FROM p
), posted AS (
  UNPIVOT (SELECT record_id, kind, seq, symbol, coalesce(price, 'nan'::DOUBLE) AS price, coalesce(open, 'nan'::DOUBLE) AS open, coalesce(high, 'nan'::DOUBLE) AS high, coalesce(low, 'nan'::DOUBLE) AS low, coalesce(close, 'nan'::DOUBLE) AS close, coalesce(volume, 'nan'::DOUBLE) AS volume, coalesce(rsi, 'nan'::DOUBLE) AS rsi, coalesce(bb_high, 'nan'::DOUBLE) AS bb_high, coalesce(bb_low, 'nan'::DOUBLE) AS bb_low, coalesce(bb_mid, 'nan'::DOUBLE) AS bb_mid, coalesce(macd, 'nan'::DOUBLE) AS macd, coalesce(macd_signal, 'nan'::DOUBLE) AS macd_signal, coalesce(macd_hist, 'nan'::DOUBLE) AS macd_hist, coalesce(predicted_price, 'nan'::DOUBLE) AS predicted_price FROM scan)
  ON price, open, high, low, close, volume, rsi, bb_high, bb_low, bb_mid, macd, macd_signal, macd_hist, predicted_price INTO NAME field VALUE posted
), own AS (
  SELECT record_id, kind, seq, symbol, field, CASE WHEN NOT isnan(posted) THEN posted END AS posted FROM posted
  WHERE (kind = 'forecast' AND field = 'predicted_price') OR field IN ('price', 'open', 'high', 'low', 'close', 'volume')
     OR (kind = 'indicator' AND field != 'predicted_price')
), true_values AS (
  SELECT 'indicator' AS kind, seq, unnest(map_entries(MAP {'price': close, 'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume, 'rsi': rsi, 'bb_high': bb_high, 'bb_low': bb_low, 'bb_mid': bb_mid, 'macd': macd, 'macd_signal': macd_signal, 'macd_hist': macd_hist})) AS e FROM i
  UNION ALL
  SELECT 'forecast', seq, unnest(map_entries(MAP {'price': price, 'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume, 'predicted_price': predicted_price})) FROM f
), j AS (
  SELECT own.*, CASE WHEN isfinite(e.value) THEN e.value END AS recomputed, t.seq IS NOT NULL AS found
  FROM own LEFT JOIN true_values t ON t.kind = own.kind AND t.seq = own.seq AND t.e.key = own.field
)
SELECT record_id, field, kind, seq, symbol, posted, recomputed,
       CASE WHEN NOT found THEN 'unmatched'
            WHEN posted IS NULL AND recomputed IS NULL THEN 'match'
            WHEN abs(posted - recomputed) <= 1e-6 * greatest(abs(posted), abs(recomputed)) THEN 'match'
            ELSE 'mismatch' END AS status
FROM j
