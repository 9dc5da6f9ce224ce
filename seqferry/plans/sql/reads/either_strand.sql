-- The distinct k-mers on either strand of each kind of genome.
-- uses: genome_kmers
SELECT kind, k, kmer FROM genome_kmers UNION SELECT kind, k, reversed FROM genome_kmers
