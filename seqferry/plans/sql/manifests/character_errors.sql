-- uses: manifest_cells
SELECT upload_id, row_no, column_name, 'characters' AS rule, 1 AS stage,
    column_name || ' can only contain characters (' || allowed || ')' AS message
FROM manifest_cells
JOIN (
    VALUES ('sample_name', 'A-Za-z0-9._-'), ('batch', 'A-Za-z0-9._-'), ('run_number', 'A-Za-z0-9._-'),
        ('district', '\sA-Za-z0-9:_-'), ('tags', 'A-Za-z0-9:_-')
) AS sets (column_name, allowed) USING (column_name)
WHERE NOT regexp_full_match(cell, '[' || replace(allowed, '\s', '\s\v\x{85}\p{Z}') || ']+')
