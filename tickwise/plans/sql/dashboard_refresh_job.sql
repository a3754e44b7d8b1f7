-- Summary cards over the selected records with a finite price and a readable time.
WITH p AS (
  SELECT record_id, received_at,
         regexp_replace(payload, ':\s*(-?NaN|-?Infinity)(\s*[,}])', ': null\2', 'g') AS j
  FROM published_records
), o AS (SELECT * FROM p WHERE json_valid(j) AND json_type(j) = 'OBJECT'),
scan AS (
SELECT record_id, received_at,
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
), chosen AS (
  SELECT * FROM scan
  WHERE symbol = 'BTCUSDT' OR NOT EXISTS (SELECT 1 FROM scan WHERE symbol = 'BTCUSDT')
), s AS (SELECT * FROM chosen WHERE symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL),
a AS (
  SELECT symbol, arg_min(price, (ts, record_id)) AS f, arg_max(price, (ts, record_id)) AS l,
         min(price) AS lowest_price, max(price) AS highest_price,
         arg_max(volume, (ts, record_id)) FILTER (WHERE volume IS NOT NULL) AS volume,
         count(DISTINCT record_id) AS n_records
  FROM s GROUP BY symbol
), c AS (SELECT *, 100.0 * (l - f) / nullif(f, 0) AS price_change_pct FROM a)
SELECT symbol, price_change_pct,
       CASE WHEN price_change_pct < 0 THEN 'down' WHEN price_change_pct >= 0 THEN 'up' END AS direction,
       lowest_price, highest_price, volume, n_records
FROM c
