-- Ticks published from the k-th stored answer of every listed symbol in round k.
WITH a AS (
  SELECT r.*, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at, response_id) AS round
  FROM quote_responses r SEMI JOIN symbols USING (symbol)
), b AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b FROM a WHERE status = 200
)
SELECT response_id, round, symbol AS requested_symbol, json_extract_string(b, '$.symbol') AS symbol, fetched_at AS ts,
       TRY_CAST(json_extract_string(b, '$.lastPrice') AS DOUBLE) AS price,
       TRY_CAST(json_extract_string(b, '$.openPrice') AS DOUBLE) AS open,
       TRY_CAST(json_extract_string(b, '$.highPrice') AS DOUBLE) AS high,
       TRY_CAST(json_extract_string(b, '$.lowPrice') AS DOUBLE) AS low,
       TRY_CAST(json_extract_string(b, '$.lastPrice') AS DOUBLE) AS close,
       TRY_CAST(json_extract_string(b, '$.volume') AS DOUBLE) AS volume
FROM b
