-- uses: genome_kmers
SELECT genome_id, k, least(kmer, reversed) AS kmer, count(*) AS n_places FROM genome_kmers WHERE k > 13 GROUP BY ALL
