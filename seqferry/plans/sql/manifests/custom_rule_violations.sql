-- uses: manifest_ingest, gate_errors
WITH checked AS (FROM manifest_ingest ANTI JOIN gate_errors USING (upload_id))
SELECT upload_id, row_no, 'district_without_region' AS rule, 'region' AS column_name,
    'region is needed with a district' AS message
FROM checked
WHERE district IS NOT NULL AND region IS NULL
UNION ALL
SELECT upload_id, row_no, 'mate_stems', 'fastq2', 'fastq1 and fastq2 must share a stem'
FROM checked
WHERE ends_with(fastq1, '_1.fastq.gz') AND ends_with(fastq2, '_2.fastq.gz') AND left(fastq1, -11) != left(fastq2, -11)
UNION ALL
SELECT upload_id, 0, 'no_negative_control', 'control', 'a negative control is needed'
FROM checked
GROUP BY upload_id
HAVING count(*) >= 8 AND count(*) FILTER (control = 'negative') = 0
