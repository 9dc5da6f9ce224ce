-- The first primary record of each read, turned back to its original orientation.
SELECT library_id, record_no, qname, CASE flag & 192 WHEN 64 THEN 1 WHEN 128 THEN 2 ELSE 0 END AS mate,
    if(flag & 16 = 0, seq, reverse(translate(seq, 'ATCGRYKMBVDHatcgrykmbvdh', 'TAGCYRMKVBHDtagcyrmkvbhd'))) AS seq,
    coalesce(if(flag & 16 = 0, qual, reverse(qual)), repeat('"', length(seq))) AS qual
FROM bam_records
WHERE flag & 2304 = 0 AND seq IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY library_id, qname, mate ORDER BY record_no) = 1
