-- Stored ticks, one row per seq.
SELECT symbol, seq, ts, price, open, high, low, close, volume
FROM tick_history
QUALIFY row_number() OVER (PARTITION BY seq) = 1
