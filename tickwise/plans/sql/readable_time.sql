-- Each message's epoch timestamp as a UTC 'yyyy-MM-dd HH:mm:ss' string, fraction cut off.
WITH m AS (
  SELECT "partition", "offset" AS seq, decode("value") AS v FROM tick_messages
), j AS (
  SELECT "partition", seq, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS v FROM m
), d AS (
  SELECT "partition", seq,
         CASE WHEN json_type(v, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
              THEN CAST(json_extract(v, '$.timestamp') AS DOUBLE) END AS t
  FROM j
)
SELECT "partition", seq, t AS "timestamp",
       CASE WHEN isfinite(t) AND t >= -62135596800 AND t < 253402300800
            THEN strftime(make_timestamp(CAST(floor(t) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') END AS readable
FROM d
