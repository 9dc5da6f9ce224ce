-- uses: judged_reads
SELECT library_id, count(*) AS reads_in, sum(n_bases)::BIGINT AS bases_in, count(*) FILTER (kept) AS reads_kept,
    sum(if(kept, n_bases, 0))::BIGINT AS bases_kept, count(*) FILTER (kept AND NOT matched) AS kept_by_mate,
    reads_kept / reads_in AS kept_share
FROM judged_reads
WHERE NOT from_bam
GROUP BY library_id
