-- uses: reports
SELECT * FROM reports WHERE has_key AND is_valid AND updated_at <= received_at + INTERVAL 24 HOUR
