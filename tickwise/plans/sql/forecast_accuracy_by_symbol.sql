-- Per symbol: counted forecasts, mean and worst error, share within 1 %.
WITH t AS (
  SELECT *, isfinite(low) AND isfinite(close) AND isfinite(price) AS ok,
         least(low, close, price) AS mn,
         CASE WHEN greatest(low, close, price) - least(low, close, price) = 0 THEN 1.0
              ELSE greatest(low, close, price) - least(low, close, price) END AS r
  FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1
), f AS (
SELECT t.symbol, t.seq, t.ts, t.price, t.open, t.high, t.low, t.close, t.volume, m.model_id, t.mn, t.r,
       CASE WHEN coalesce(t.ok, false) THEN m.bias + m.weights[1] * (t.low - t.mn) / t.r
            + m.weights[2] * (t.close - t.mn) / t.r + m.weights[3] * (t.price - t.mn) / t.r END AS model_output
FROM t JOIN models m ON m.symbol = t.symbol
), p AS (
SELECT *, mn + r * model_output AS predicted_price,
       CASE WHEN price <> 0 AND model_output IS NOT NULL AND isfinite(price)
            THEN 100.0 * abs(price - (mn + r * model_output)) / price END AS error_pct
FROM f
)
SELECT symbol, count(*) AS n_forecasts, avg(error_pct) AS mean_error_pct, max(error_pct) AS max_error_pct,
       avg(CASE WHEN error_pct <= 1 THEN 1.0 ELSE 0.0 END) AS within_1pct
FROM p WHERE error_pct IS NOT NULL GROUP BY symbol
