-- Mean error of forecasts, and of no change, against the close of the next tick.
WITH d AS (
  SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1
), v AS (
  SELECT * FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
), f AS (
WITH t AS (
  SELECT *, isfinite(low) AND isfinite(close) AND isfinite(price) AS ok,
         least(low, close, price) AS mn,
         CASE WHEN greatest(low, close, price) - least(low, close, price) = 0 THEN 1.0
              ELSE greatest(low, close, price) - least(low, close, price) END AS r
  FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1
)
SELECT t.symbol, t.seq, t.ts, t.price,
       CASE WHEN coalesce(t.ok, false) THEN t.mn + t.r * (m.bias + m.weights[1] * (t.low - t.mn) / t.r
            + m.weights[2] * (t.close - t.mn) / t.r + m.weights[3] * (t.price - t.mn) / t.r) END AS predicted_price,
       m.model_id
FROM t JOIN models m ON m.symbol = t.symbol
), n AS (
  SELECT v.symbol, v.close, f.predicted_price, lead(v.close) OVER (PARTITION BY v.symbol ORDER BY v.ts, v.seq) AS next_close
  FROM v LEFT JOIN f USING (seq)
), e AS (
  SELECT symbol, count(*) AS n_forecasts, avg(100 * abs(predicted_price - next_close) / abs(next_close)) AS model_error_pct,
         avg(100 * abs(close - next_close) / abs(next_close)) AS naive_error_pct
  FROM n WHERE predicted_price IS NOT NULL AND next_close != 0 GROUP BY symbol
)
SELECT *, 1 - model_error_pct / nullif(naive_error_pct, 0) AS skill FROM e
