-- uses: reports
WITH landed AS (SELECT received_at::DATE AS report_date, count(*) AS n_rows FROM price_reports GROUP BY ALL)
SELECT report_date, n_rows, count(*) AS n_reports, count(DISTINCT poll_id) AS n_polls,
    count(*) FILTER (NOT has_key) AS n_null_key,
    count(*) FILTER (known_price IS NULL) AS n_no_price,
    count(*) FILTER (price <= 0) AS n_not_positive,
    count(*) FILTER (updated_at IS NULL) AS n_bad_time,
    count(*) FILTER (updated_at < received_at - INTERVAL 1 HOUR) AS n_late,
    count(*) FILTER (updated_at > received_at) AS n_future
FROM reports JOIN landed ON report_date = received_at::DATE GROUP BY ALL
