-- First and last price by (ts, seq) per symbol and the signed percentage change.
WITH t AS (SELECT * FROM tick_history WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price)),
a AS (SELECT symbol, arg_min(price, (ts, seq)) AS first_price, arg_max(price, (ts, seq)) AS last_price FROM t GROUP BY symbol)
SELECT symbol, first_price, last_price, 100.0 * (last_price - first_price) / nullif(first_price, 0) AS price_change_pct FROM a
