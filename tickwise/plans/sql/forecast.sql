-- Predicted price of every distinct tick whose symbol has a model (linear model on scaled [low, close, price]).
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
