-- Each distinct tick with its symbol's model.
SELECT t.symbol, t.seq, m.model_id, m.weights, m.bias
FROM (SELECT * FROM tick_history QUALIFY row_number() OVER (PARTITION BY seq) = 1) t
JOIN models m ON m.symbol = t.symbol
