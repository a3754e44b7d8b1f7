-- Long-format values of the twelve dashboard chart series, NULL values left out.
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
), pts AS (
SELECT record_id, symbol, ts, 'price' AS chart, 'price' AS series, CAST(price AS DOUBLE) AS value FROM scan WHERE kind = 'forecast'
UNION ALL
SELECT record_id, symbol, ts, 'price' AS chart, 'predicted_price' AS series, CAST(predicted_price AS DOUBLE) AS value FROM scan WHERE kind = 'forecast'
UNION ALL
SELECT record_id, symbol, ts, 'accuracy' AS chart, 'error_pct' AS series, CAST(CASE WHEN price <> 0 THEN 100.0 * abs(price - predicted_price) / price END AS DOUBLE) AS value FROM scan WHERE kind = 'forecast'
UNION ALL
SELECT record_id, symbol, ts, 'rsi' AS chart, 'rsi' AS series, CAST(rsi AS DOUBLE) AS value FROM scan WHERE kind = 'indicator'
UNION ALL
SELECT record_id, symbol, ts, 'rsi' AS chart, 'overbought' AS series, CAST(70.0 AS DOUBLE) AS value FROM scan WHERE kind = 'indicator'
UNION ALL
SELECT record_id, symbol, ts, 'rsi' AS chart, 'oversold' AS series, CAST(30.0 AS DOUBLE) AS value FROM scan WHERE kind = 'indicator'
UNION ALL
SELECT record_id, symbol, ts, 'macd' AS chart, 'macd' AS series, CAST(macd AS DOUBLE) AS value FROM scan WHERE kind = 'indicator'
UNION ALL
SELECT record_id, symbol, ts, 'macd' AS chart, 'macd_signal' AS series, CAST(macd_signal AS DOUBLE) AS value FROM scan WHERE kind = 'indicator'
UNION ALL
SELECT record_id, symbol, ts, 'macd' AS chart, 'macd_hist' AS series, CAST(macd_hist AS DOUBLE) AS value FROM scan WHERE kind = 'indicator'
UNION ALL
SELECT record_id, symbol, ts, 'bollinger' AS chart, 'bb_high' AS series, CAST(bb_high AS DOUBLE) AS value FROM scan WHERE kind = 'indicator'
UNION ALL
SELECT record_id, symbol, ts, 'bollinger' AS chart, 'bb_low' AS series, CAST(bb_low AS DOUBLE) AS value FROM scan WHERE kind = 'indicator'
UNION ALL
SELECT record_id, symbol, ts, 'bollinger' AS chart, 'price' AS series, CAST(price AS DOUBLE) AS value FROM scan WHERE kind = 'indicator'
)
SELECT * FROM pts WHERE value IS NOT NULL
