-- Quote responses with status exactly 200, unchanged.
SELECT response_id, poll_id, symbol, status, body, fetched_at FROM quote_responses WHERE status = 200
