-- The k-mers of the genomes and their reverse complements, for every k in use.
-- uses: genome_words
SELECT genome_id, kind, record_no, position, k, word[:k] AS kmer,
    reverse(translate(word[:k], 'ACGT', 'TGCA')) AS reversed
FROM genome_words, (VALUES (13), (15), (21), (31)) AS lengths (k)
WHERE (kind = 'target' OR kind = 'host' AND k = 31) AND length(word) >= k AND regexp_full_match(word[:k], '[ACGT]+')
