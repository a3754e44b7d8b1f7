-- Distinct ticks whose symbol exactly equals a model's symbol.
SELECT symbol, seq, ts, price, open, high, low, close, volume
FROM tick_history t
WHERE EXISTS (SELECT 1 FROM models m WHERE m.symbol = t.symbol)
QUALIFY row_number() OVER (PARTITION BY seq) = 1
