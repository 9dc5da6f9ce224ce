-- Every manifest and mapping as a list of records, each a list of unquoted cells.
SELECT source, id, content IS NULL AS is_missing, text IS NOT NULL AS is_readable,
    [
        [
            CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]
        FOR record IN regexp_extract_all(
            regexp_replace(text, '^\x{FEFF}', ''), '(?:"[^"]*")*(?:,(?:"[^"]*")*|[^\r\n])*'
        )
        IF record != ''
    ] AS records
FROM (
    SELECT 'manifest' AS source, upload_id AS id, content, try(decode(content)) AS text FROM manifests
    UNION ALL
    SELECT 'mapping', mapping_id, content, try(decode(content)) FROM mapping_files
)
