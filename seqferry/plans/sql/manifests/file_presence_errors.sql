-- uses: manifest_cells
SELECT DISTINCT named.upload_id, row_no, column_name, 'presence' AS rule, 2 AS stage,
    CASE WHEN cell IS NULL THEN column_name || ' not specified'
        WHEN path IS NULL THEN cell || ' does not exist'
        ELSE cell || ' is too small (< 100 bytes)' END AS message
FROM manifest_cells AS named
LEFT JOIN folder_files AS held ON held.upload_id = named.upload_id AND path = cell
WHERE names_file AND coalesce(size_bytes, 0) < 100
