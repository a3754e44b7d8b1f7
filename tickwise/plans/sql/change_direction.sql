-- Each symbol's first-to-last price change labelled down (< 0) or up.
WITH t AS (SELECT * FROM tick_history WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price)),
a AS (SELECT symbol, arg_min(price, (ts, seq)) AS f, arg_max(price, (ts, seq)) AS l FROM t GROUP BY symbol),
c AS (SELECT symbol, 100.0 * (l - f) / nullif(f, 0) AS price_change_pct FROM a)
SELECT symbol, price_change_pct,
       CASE WHEN price_change_pct < 0 THEN 'down' WHEN price_change_pct >= 0 THEN 'up' END AS direction
FROM c
