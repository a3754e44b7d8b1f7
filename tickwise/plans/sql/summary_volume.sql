-- Volume of each symbol's latest tick with a finite price and volume, and its time.
WITH t AS (SELECT * FROM tick_history
           WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND isfinite(volume))
SELECT symbol, arg_max(volume, (ts, seq)) AS volume, max(ts) AS as_of FROM t GROUP BY symbol
