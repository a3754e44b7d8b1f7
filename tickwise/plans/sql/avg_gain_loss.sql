-- Trailing means of gain and loss over 15 ticks (period 14).
WITH d AS (SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1),
c AS (
  SELECT symbol, seq, ts, close - lag(close) OVER (PARTITION BY symbol ORDER BY ts, seq) AS chg
  FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
),
g AS (
  SELECT *, CASE WHEN chg > 0 THEN chg ELSE 0.0 END AS gain,
            CASE WHEN chg < 0 THEN -chg ELSE 0.0 END AS loss FROM c
)
SELECT symbol, seq,
       avg(gain) OVER w AS avg_gain, avg(loss) OVER w AS avg_loss
FROM g
WINDOW w AS (PARTITION BY symbol ORDER BY ts, seq ROWS BETWEEN 14 PRECEDING AND CURRENT ROW)
