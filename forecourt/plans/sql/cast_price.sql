-- uses: listed_prices, sent_types
SELECT poll_id, pos, types[2] AS sent_as, price FROM listed_prices JOIN sent_types USING (poll_id, pos)
