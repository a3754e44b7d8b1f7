-- [low, close, price] scaled by its own minimum and range (range 1 when 0); NULL unless all finite.
WITH t AS (
  SELECT *, isfinite(low) AND isfinite(close) AND isfinite(price) AS ok,
         least(low, close, price) AS mn, greatest(low, close, price) - least(low, close, price) AS sp
  FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1
), s AS (
  SELECT symbol, seq, ok, CASE WHEN ok THEN mn END AS seq_min,
         CASE WHEN ok THEN (CASE WHEN sp = 0 THEN 1.0 ELSE sp END) END AS seq_range, low, close, price
  FROM t
)
SELECT symbol, seq, seq_min, seq_range,
       CASE WHEN coalesce(ok, false) THEN [(low - seq_min) / seq_range, (close - seq_min) / seq_range,
                           (price - seq_min) / seq_range] END AS scaled
FROM s
