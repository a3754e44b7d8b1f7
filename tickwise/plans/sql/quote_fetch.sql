-- The first stored answer of every listed symbol.
SELECT response_id, symbol, status, body, fetched_at
FROM quote_responses SEMI JOIN symbols USING (symbol)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at, response_id) = 1
