-- uses: listed_prices, sent_types
SELECT poll_id, pos, types[1] AS sent_as, stationcode FROM listed_prices JOIN sent_types USING (poll_id, pos)
