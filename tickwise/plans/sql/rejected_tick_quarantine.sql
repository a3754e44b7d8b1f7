-- Messages that cannot become valid ticks, with the first reason that applies.
WITH m AS (
  SELECT "partition", "offset" AS seq, decode("value") AS v FROM tick_messages
), j AS (
  SELECT "partition", seq, v, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m
), r AS (
  SELECT "partition", seq, v,
    CASE WHEN o IS NULL THEN 'undecodable'
         WHEN json_extract_string(o, '$.symbol') IS NULL THEN 'no_symbol'
         WHEN json_type(o, '$.timestamp') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              OR json_type(o, '$.timestamp') IS NULL
              OR NOT (CAST(json_extract(o, '$.timestamp') AS DOUBLE) >= -62135596800 AND CAST(json_extract(o, '$.timestamp') AS DOUBLE) < 253402300800) THEN 'no_time'
         WHEN NOT coalesce(isfinite(TRY_CAST(json_extract_string(o, '$.close') AS DOUBLE)), false) THEN 'bad_close'
    END AS reason
  FROM j
)
SELECT "partition", seq, v AS value, reason FROM r WHERE reason IS NOT NULL
