SELECT date_trunc('hour', polled_at) AS hour_start, count(*) AS n_replies,
    count(*) FILTER (http_status = 401) AS n_unauthorised,
    count(*) FILTER (http_status IS NULL OR http_status >= 500) AS n_faults,
    count(*) FILTER (logged_at - polled_at > INTERVAL 1 HOUR) AS n_late,
    n_replies >= 5 AND n_faults >= n_replies / 2 AS outage
FROM (SELECT DISTINCT * FROM status_replies)
GROUP BY hour_start
