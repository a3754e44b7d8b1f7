-- Wire fields of each message value; a quoted or non-numeric timestamp is NULL; bad JSON gives all NULL.
WITH m AS (
  SELECT "partition", "offset" AS seq, decode("value") AS v FROM tick_messages
), j AS (
  SELECT "partition", seq, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS v FROM m
)
SELECT "partition", seq,
       json_extract_string(v, '$.symbol') AS symbol, json_extract_string(v, '$.price') AS price,
       json_extract_string(v, '$.open') AS open, json_extract_string(v, '$.high') AS high,
       json_extract_string(v, '$.low') AS low, json_extract_string(v, '$.close') AS close,
       json_extract_string(v, '$.volume') AS volume,
       CASE WHEN json_type(v, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
            THEN CAST(json_extract(v, '$.timestamp') AS DOUBLE) END AS timestamp
FROM j
