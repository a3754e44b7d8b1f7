-- Ticks per RSI zone per symbol and UTC day; RSI over each symbol's whole history.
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
),
z AS (
  SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS day,
         round(100.0 - 100.0 / (1.0 + ag / nullif(al, 0.0)), 6) AS r
  FROM m
)
SELECT symbol, day, count(*) AS n_ticks,
       count(*) FILTER (WHERE r > 70) AS overbought,
       count(*) FILTER (WHERE r < 30) AS oversold,
       count(*) FILTER (WHERE r BETWEEN 30 AND 70) AS neutral,
       count(*) FILTER (WHERE r IS NULL) AS no_rsi
FROM z GROUP BY symbol, day
