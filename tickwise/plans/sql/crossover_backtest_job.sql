-- Positions bought at the first bullish crossover and sold at the next bearish one.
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
), e AS (
SELECT symbol, seq, ts, close, macd, macd_signal, direction FROM (
  SELECT *,
    CASE WHEN prev_s <= 0 AND s > 0 THEN 'bullish' WHEN prev_s >= 0 AND s < 0 THEN 'bearish' END AS direction
  FROM (
    SELECT *, lag(s) OVER (PARTITION BY symbol ORDER BY pos) AS prev_s FROM (
      SELECT *, CASE WHEN abs(macd_hist) <= 1e-9 * greatest(1.0, abs(close)) THEN 0 ELSE sign(macd_hist) END AS s
      FROM x
    )
  )
) WHERE direction IS NOT NULL
), turns AS (
  SELECT * FROM e QUALIFY direction IS DISTINCT FROM lag(direction) OVER (PARTITION BY symbol ORDER BY ts, seq)
), legs AS (
  SELECT *, lead(seq) OVER o AS exit_seq, lead(ts) OVER o AS exit_ts, lead(close) OVER o AS exit_price
  FROM turns WINDOW o AS (PARTITION BY symbol ORDER BY ts, seq)
)
SELECT seq AS entry_seq, symbol, ts AS entry_ts, close AS entry_price, exit_seq, exit_ts, exit_price,
       100 * (exit_price - close) / nullif(close, 0) AS return_pct
FROM legs WHERE direction = 'bullish'
