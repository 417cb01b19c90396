-- uses: reports, time_readings
SELECT lastupdated, count(*) AS n_reports, strict_time, dayfirst_time
FROM reports JOIN time_readings USING (lastupdated) GROUP BY ALL
