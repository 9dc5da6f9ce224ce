-- uses: judged_reads
WITH counted AS (
    SELECT library_id, kept, n_bases AS size,
        size - length(translate(seq, 'GCgc', '')) AS n_gc,
        size - length(translate(seq, 'ACGTacgt', '')) AS n_called,
        [unicode(code) - 33 FOR code IN regexp_extract_all(if(length(qual) = n_bases, qual, ''), '(?s).')] AS qualities
    FROM judged_reads
    WHERE NOT from_bam
)
SELECT library_id, kept, count(*) AS n_reads, sum(size)::BIGINT AS n_bases, max(size) AS max_length,
    sum(n_gc) / nullif(sum(n_called), 0) AS gc_share,
    sum(size - n_called) / nullif(sum(size), 0) AS ambiguous_share,
    sum(list_sum(qualities)) / nullif(sum(len(qualities)), 0) AS mean_quality,
    sum(len([quality FOR quality IN qualities IF quality >= 30])) / nullif(sum(len(qualities)), 0) AS q30_share
FROM counted
GROUP BY library_id, kept
