SELECT org_id, regexp_replace(line, '[\s\v\x{85}\p{Z}]+$', '') AS tag, count(*) AS n_lines
FROM (
    SELECT org_id, unnest(regexp_split_to_array(regexp_replace(tags_file, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line
    FROM organisations
    WHERE tags_file != ''
)
GROUP BY ALL
