-- Forecast records of every message with symbol and time whose symbol has a model.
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
), f AS (
  SELECT t.*, m.model_id, m.weights, m.bias,
         isfinite(t.low) AND isfinite(t.close) AND isfinite(t.price) AS ok,
         least(t.low, t.close, t.price) AS mn,
         CASE WHEN greatest(t.low, t.close, t.price) - least(t.low, t.close, t.price) = 0 THEN 1.0
              ELSE greatest(t.low, t.close, t.price) - least(t.low, t.close, t.price) END AS r
  FROM typed t JOIN models m ON m.symbol = t.symbol
  WHERE t.symbol IS NOT NULL AND t.ts IS NOT NULL
), p AS (
  SELECT *, CASE WHEN coalesce(ok, false) THEN mn + r * (bias + weights[1] * (low - mn) / r
            + weights[2] * (close - mn) / r + weights[3] * (price - mn) / r) END AS predicted_price
  FROM f
)
SELECT symbol, price, volume, open, high, low, close,
       strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') AS timestamp, predicted_price, "partition", seq, ts, model_id
FROM p
