-- uses: bam_reads
WITH taken AS (
    SELECT library_id, record_no, mate, count(*) FILTER (mate > 0) OVER (PARTITION BY library_id, qname) AS n_mates
    FROM bam_reads
)
SELECT library_id, count(*) AS n_records,
    count(*) FILTER (flag & 2304 != 0) AS n_not_primary,
    count(*) FILTER (flag & 2304 = 0 AND seq IS NULL) AS n_no_seq,
    count(*) FILTER (flag & 2304 = 0 AND seq IS NOT NULL AND mate IS NULL) AS n_repeats,
    count(*) FILTER (mate = 0) AS n_single,
    count(*) FILTER (mate > 0) AS n_paired,
    count(*) FILTER (mate > 0 AND n_mates = 1) AS n_lone
FROM (SELECT DISTINCT * FROM bam_records) LEFT JOIN taken USING (library_id, record_no)
GROUP BY library_id
