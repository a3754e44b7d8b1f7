-- Each response's fetch time as epoch seconds with microseconds.
SELECT response_id, fetched_at, epoch_us(fetched_at) / 1e6 AS timestamp FROM quote_responses
