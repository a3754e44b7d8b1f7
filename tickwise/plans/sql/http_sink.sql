-- Tries and outcome of posting each valid message, from the recorded answers; a try that is not listed is answered with 200.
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
), tries AS (
  SELECT "partition", seq AS "offset", 1 AS attempt FROM typed WHERE is_valid
  UNION ALL
  SELECT t."partition", t."offset", t.attempt + 1
  FROM tries t JOIN endpoint_replies e ON e."partition" = t."partition" AND e."offset" = t."offset" AND e.attempt = t.attempt
  WHERE t.attempt < 5 AND (e.status IS NULL OR e.status IN (408, 425, 429) OR e.status BETWEEN 500 AND 599)
), last AS (SELECT "partition", "offset", max(attempt) AS tries FROM tries GROUP BY ALL),
answered AS (
  SELECT l.*, CASE WHEN e.attempt IS NULL THEN 200 ELSE e.status END AS status
  FROM last l LEFT JOIN endpoint_replies e ON e."partition" = l."partition" AND e."offset" = l."offset" AND e.attempt = l.tries
)
SELECT "partition", "offset", tries, status,
       CASE WHEN status BETWEEN 200 AND 299 THEN 'delivered'
            WHEN status IS NULL OR status IN (408, 425, 429) OR status BETWEEN 500 AND 599 THEN 'failed' ELSE 'refused' END AS outcome
FROM answered
