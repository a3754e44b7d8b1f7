-- Symbols with ticks but no model, with their distinct tick counts.
SELECT symbol, count(DISTINCT seq) AS n_ticks
FROM tick_history t
WHERE NOT EXISTS (SELECT 1 FROM models m WHERE m.symbol = t.symbol)
GROUP BY symbol
