-- Per requested symbol: responses, successes and failure classes.
SELECT symbol, count(*) AS n_responses,
       count(*) FILTER (WHERE status = 200) AS n_ok,
       count(*) FILTER (WHERE status = 429) AS n_rate_limited,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_server_error,
       count(*) FILTER (WHERE status IS NULL) AS n_transport_error,
       count(*) FILTER (WHERE status <> 200 AND status <> 429 AND status NOT BETWEEN 500 AND 599) AS n_other
FROM quote_responses GROUP BY symbol
