-- uses: staged_violations
SELECT (3 - grouping(rule) - grouping(column_name) - grouping(org_id))::INTEGER AS level, rule, column_name, org_id,
    count(*) AS n_errors, count(DISTINCT upload_id) AS n_manifests,
    count(DISTINCT (upload_id, row_no)) FILTER (row_no > 0) AS n_samples
FROM staged_violations JOIN manifests USING (upload_id)
GROUP BY ROLLUP (rule, column_name, org_id)
HAVING count(*) > 0
