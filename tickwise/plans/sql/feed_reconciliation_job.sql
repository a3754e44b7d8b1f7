-- Each usable quote with the latest tick stored for its symbol when it was fetched.
WITH d AS (
  SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1
), v AS (
  SELECT * FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
), q AS (
  SELECT response_id, fetched_at, json_extract_string(b, '$.symbol') AS symbol,
         TRY_CAST(json_extract_string(b, '$.lastPrice') AS DOUBLE) AS quote_price
  FROM (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS b FROM quote_responses WHERE status = 200)
), j AS (
  SELECT q.*, v.seq, v.ts, v.close
  FROM (FROM q WHERE symbol IS NOT NULL AND isfinite(quote_price)) q
  LEFT JOIN v ON v.symbol = q.symbol AND v.ts <= q.fetched_at
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY v.ts DESC NULLS LAST, v.seq DESC) = 1
)
SELECT response_id, symbol, fetched_at, quote_price, seq, ts, close, (epoch_us(fetched_at) - epoch_us(ts)) / 1e6 AS age_seconds,
       100 * (close - quote_price) / nullif(quote_price, 0) AS diff_pct
FROM j
