-- Lowest and highest finite price per symbol (ticks with a time).
SELECT symbol, min(price) AS lowest_price, max(price) AS highest_price
FROM tick_history WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price)
GROUP BY symbol
