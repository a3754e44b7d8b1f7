-- Per symbol and UTC day: sample deviation and sum of log returns between consecutive valid ticks.
WITH d AS (SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1),
v AS (
  SELECT symbol, seq, ts, close, lag(close) OVER (PARTITION BY symbol ORDER BY ts, seq) AS prev_close
  FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(close)
), r AS (
  SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS day, ln(close / prev_close) AS lr
  FROM v WHERE close > 0 AND prev_close > 0
)
SELECT symbol, day, count(*) AS n_returns, stddev_samp(lr) AS volatility, sum(lr) AS net_log_return
FROM r GROUP BY symbol, day
