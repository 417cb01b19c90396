-- The JSON types of each price's station code and amount.
-- uses: responses
SELECT poll_id, pos, list_transform(json_type(e, ['stationcode', 'price']), lambda t: CASE
    WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number' ELSE lower(t) END) AS types
FROM (SELECT poll_id, unnest(prices) AS e, unnest(range(len(prices))) AS pos FROM responses)
