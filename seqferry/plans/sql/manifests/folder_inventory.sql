-- uses: manifest_ingest
WITH named AS (SELECT DISTINCT upload_id, unnest([fastq, fastq1, fastq2, bam]) AS path FROM manifest_ingest),
files AS (
    SELECT DISTINCT upload_id, folder_files.path, size_bytes,
        named.path IS NULL AND regexp_matches(folder_files.path, '\.(fastq\.gz|bam)$') AS unnamed
    FROM folder_files LEFT JOIN named USING (upload_id, path)
)
SELECT upload_id, count(path) AS n_files, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes < 100) AS n_small, count(*) FILTER (unnamed) AS n_unnamed,
    coalesce(sum(size_bytes) FILTER (unnamed), 0)::BIGINT AS unnamed_bytes
FROM files FULL JOIN manifests USING (upload_id)
GROUP BY upload_id
