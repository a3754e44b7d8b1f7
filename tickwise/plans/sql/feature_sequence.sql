-- The last 3 of [open, high, low, close, price] per distinct tick.
SELECT symbol, seq, [low, close, price] AS features
FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1
