-- uses: listed_samples, sample_tags, allowed_tags
SELECT upload_id, row_no, 'tags' AS column_name, 'tags_repeated' AS rule, 1 AS stage, 'tags are duplicated' AS message
FROM sample_tags
GROUP BY upload_id, row_no
HAVING count(DISTINCT tag) < count(*)
UNION ALL
SELECT upload_id, row_no, 'tags', 'tags_unknown', 1, 'tags do not validate'
FROM (
    SELECT upload_id, row_no, org_id FROM sample_tags ANTI JOIN allowed_tags USING (org_id, tag)
    UNION SELECT upload_id, row_no, org_id FROM listed_samples WHERE tags IS NULL AND 'tags' IN header
)
JOIN organisations USING (org_id)
WHERE tags_file IS NOT NULL
