-- uses: sample_tags, allowed_tags
SELECT org_id, tag, CASE WHEN tags_file IS NOT NULL THEN n_lines IS NOT NULL END AS allowed,
    count(upload_id) AS n_samples, count(DISTINCT upload_id) AS n_manifests, max(received_at) AS last_used_at
FROM (SELECT DISTINCT * FROM sample_tags WHERE org_id IS NOT NULL)
FULL JOIN allowed_tags USING (org_id, tag)
LEFT JOIN organisations USING (org_id)
GROUP BY ALL
