-- Ticks whose ts is earlier than the greatest ts of earlier-arriving (smaller seq) ticks of the symbol.
WITH d AS (
  SELECT * FROM tick_history WHERE ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY seq) = 1
), p AS (
  SELECT symbol, seq, ts,
         max(ts) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM d
)
SELECT symbol, seq, ts, prior_max_ts,
       (epoch_us(prior_max_ts) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM p WHERE ts < prior_max_ts
