-- Indicators per valid tick with the forecast of its symbol's model (if any) and its error.
WITH RECURSIVE d AS (
  SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1
), v AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, seq) AS pos
  FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
), r AS (
  SELECT symbol, pos, close AS es, close AS el FROM v WHERE pos = 1
  UNION ALL
  SELECT v.symbol, v.pos,
         CASE WHEN v.pos <= 12 THEN v.close ELSE (2.0 / 13) * v.close + (1 - 2.0 / 13) * r.es END,
         CASE WHEN v.pos <= 26 THEN v.close ELSE (2.0 / 27) * v.close + (1 - 2.0 / 27) * r.el END
  FROM r JOIN v ON v.symbol = r.symbol AND v.pos = r.pos + 1
), c AS (
  SELECT v.*, r.es AS ema_short, r.el AS ema_long, r.es - r.el AS macd,
         v.close - lag(v.close) OVER (PARTITION BY v.symbol ORDER BY v.pos) AS chg
  FROM v JOIN r USING (symbol, pos)
), w AS (
  SELECT *,
    avg(CASE WHEN chg > 0 THEN chg ELSE 0.0 END) OVER f14 AS ag,
    avg(CASE WHEN chg < 0 THEN -chg ELSE 0.0 END) OVER f14 AS al,
    avg(close) OVER f20 AS bb_mid, stddev_samp(close) OVER f20 AS sd,
    avg(macd) OVER f9 AS macd_signal
  FROM c
  WINDOW f14 AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 14 PRECEDING AND CURRENT ROW),
         f20 AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
         f9 AS (PARTITION BY symbol ORDER BY pos ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
), x AS (
SELECT symbol, seq, ts, price, open, high, low, close, volume, pos,
       100.0 - 100.0 / (1.0 + ag / nullif(al, 0.0)) AS rsi,
       bb_mid + 2 * sd AS bb_high, bb_mid - 2 * sd AS bb_low, bb_mid,
       ema_short, ema_long, macd, macd_signal, macd - macd_signal AS macd_hist
FROM w
)
SELECT x.symbol, x.seq, x.ts, x.price, x.close, x.rsi, x.bb_high, x.bb_low, x.bb_mid, x.macd, x.macd_signal,
       x.macd_hist, p.predicted_price,
       CASE WHEN x.price <> 0 AND p.predicted_price IS NOT NULL
            THEN 100.0 * abs(x.price - p.predicted_price) / x.price END AS error_pct
FROM x LEFT JOIN (
  SELECT t.seq, CASE WHEN isfinite(t.low) AND isfinite(t.close) AND isfinite(t.price) THEN
    least(t.low, t.close, t.price) + rng * (m.bias
      + m.weights[1] * (t.low - least(t.low, t.close, t.price)) / rng
      + m.weights[2] * (t.close - least(t.low, t.close, t.price)) / rng
      + m.weights[3] * (t.price - least(t.low, t.close, t.price)) / rng) END AS predicted_price
  FROM (SELECT *, CASE WHEN greatest(low, close, price) - least(low, close, price) = 0 THEN 1.0
                       ELSE greatest(low, close, price) - least(low, close, price) END AS rng FROM x) t
  JOIN models m ON m.symbol = t.symbol
) p USING (seq)
