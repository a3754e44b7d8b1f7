-- One-minute bars of all messages but those whose minute had ended ten minutes before the latest earlier one.
WITH m AS (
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
), t AS (
  SELECT *, time_bucket(INTERVAL 1 minute, ts) AS bar_start,
         max(ts) OVER (PARTITION BY symbol ORDER BY "partition", seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM typed WHERE is_valid
)
SELECT symbol, bar_start, arg_min(close, (ts, seq)) AS open, max(close) AS high, min(close) AS low,
       arg_max(close, (ts, seq)) AS close, arg_max(volume, (ts, seq)) FILTER (WHERE isfinite(volume)) AS volume,
       count(*) AS n_ticks
FROM t WHERE NOT coalesce(bar_start + INTERVAL 1 minute <= newest - INTERVAL 10 minute, false)
GROUP BY symbol, bar_start
