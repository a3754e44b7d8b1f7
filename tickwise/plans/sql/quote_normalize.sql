-- Wire tick per status-200 response: lastPrice as price and close, fields as text, fetch time in epoch seconds.
WITH r AS (
  SELECT response_id, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b
  FROM quote_responses WHERE status = 200
)
SELECT response_id,
       json_extract_string(b, '$.symbol') AS symbol,
       json_extract_string(b, '$.lastPrice') AS price,
       json_extract_string(b, '$.openPrice') AS open,
       json_extract_string(b, '$.highPrice') AS high,
       json_extract_string(b, '$.lowPrice') AS low,
       json_extract_string(b, '$.lastPrice') AS close,
       json_extract_string(b, '$.volume') AS volume,
       epoch_us(fetched_at) / 1e6 AS timestamp
FROM r
