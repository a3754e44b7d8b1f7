-- Summary cards over all typed messages with symbol, time and finite price; retries count.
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
), s AS (SELECT * FROM typed WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price)),
a AS (
  SELECT symbol, arg_min(price, (ts, seq)) AS f, arg_max(price, (ts, seq)) AS l,
         min(price) AS lowest_price, max(price) AS highest_price,
         arg_max(volume, (ts, seq)) FILTER (WHERE isfinite(volume)) AS volume, count(*) AS n_ticks
  FROM s GROUP BY symbol
), c2 AS (SELECT *, 100.0 * (l - f) / nullif(f, 0) AS price_change_pct FROM a)
SELECT symbol, price_change_pct,
       CASE WHEN price_change_pct < 0 THEN 'down' WHEN price_change_pct >= 0 THEN 'up' END AS direction,
       lowest_price, highest_price, volume, n_ticks
FROM c2
