-- uses: manifest_ingest
SELECT upload_id, row_no, run_number, assigned_run_number
FROM manifest_ingest
LEFT JOIN (
    SELECT upload_id, run_number,
        row_number() OVER (PARTITION BY upload_id ORDER BY min(row_no))::INTEGER AS assigned_run_number
    FROM manifest_ingest
    WHERE run_number IS NOT NULL
    GROUP BY upload_id, run_number
) USING (upload_id, run_number)
