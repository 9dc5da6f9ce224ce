-- The reads table without its repeated rows.
SELECT DISTINCT * FROM fastq_reads
