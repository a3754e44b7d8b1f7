-- Summary cards per symbol and UTC day.
WITH t AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM tick_history
           WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price)),
a AS (
  SELECT symbol, day, arg_min(price, (ts, seq)) AS f, arg_max(price, (ts, seq)) AS l,
         min(price) AS lowest_price, max(price) AS highest_price,
         arg_max(volume, (ts, seq)) FILTER (WHERE isfinite(volume)) AS volume, count(DISTINCT seq) AS n_ticks
  FROM t GROUP BY symbol, day
), c AS (SELECT *, 100.0 * (l - f) / nullif(f, 0) AS price_change_pct FROM a)
SELECT symbol, day, price_change_pct,
       CASE WHEN price_change_pct < 0 THEN 'down' WHEN price_change_pct >= 0 THEN 'up' END AS direction,
       lowest_price, highest_price, volume, n_ticks
FROM c
