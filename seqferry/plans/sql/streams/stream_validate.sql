-- uses: manifest_shapes, staged_violations
SELECT upload_id, if(count(message) = 0, 'completed', 'failure') AS status, min(stage) AS failed_stage,
    coalesce(n_rows, 0) AS n_samples, count(message) AS n_errors,
    coalesce(list(message ORDER BY position) FILTER (message IS NOT NULL), []) AS messages
FROM manifest_shapes LEFT JOIN staged_violations USING (upload_id)
GROUP BY upload_id, n_rows
