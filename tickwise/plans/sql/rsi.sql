-- Relative Strength Index (period 14) from plain means; NULL when the mean loss is 0.
WITH d AS (SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1),
c AS (
  SELECT symbol, seq, ts, close, close - lag(close) OVER (PARTITION BY symbol ORDER BY ts, seq) AS chg
  FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
),
g AS (
  SELECT *, CASE WHEN chg > 0 THEN chg ELSE 0.0 END AS gain,
            CASE WHEN chg < 0 THEN -chg ELSE 0.0 END AS loss FROM c
),
m AS (
  SELECT *, avg(gain) OVER w AS ag, avg(loss) OVER w AS al FROM g
  WINDOW w AS (PARTITION BY symbol ORDER BY ts, seq ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
)
SELECT symbol, seq, ts, close, 100.0 - 100.0 / (1.0 + ag / nullif(al, 0.0)) AS rsi FROM m
