-- uses: responses
WITH elements AS (
    SELECT feed_id, poll_id, 'stations' AS section, unnest(stations) AS e FROM responses
    UNION ALL SELECT feed_id, poll_id, 'prices', unnest(prices) FROM responses
), members AS (
    SELECT *, unnest(json_keys(e)) AS field_name, lower(unnest(json_type(e, '$.*'))) AS sent_as FROM elements
), typed AS (
    SELECT feed_id, section, field_name,
        CASE WHEN sent_as = 'varchar' THEN 'string'
            WHEN sent_as IN ('double', 'bigint', 'ubigint') THEN 'number' ELSE sent_as END AS json_type,
        count(*) AS n_values, min(poll_id) AS first_poll_id
    FROM members GROUP BY ALL
), documented (section, field_name, expected) AS (
    SELECT 'stations', unnest(['brandid', 'stationid', 'brand', 'code', 'name', 'address']), 'string'
    UNION ALL SELECT 'prices', unnest(['stationcode', 'fueltype', 'lastupdated']), 'string'
    UNION ALL VALUES
        ('stations', 'location', 'object'), ('stations', 'isAdBlueAvailable', 'boolean'), ('prices', 'price', 'number')
)
SELECT typed.*, expected IS NOT NULL AND json_type IN ('null', expected) AS declared
FROM typed LEFT JOIN documented USING (section, field_name)
