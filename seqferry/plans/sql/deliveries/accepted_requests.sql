-- The download requests that are not refused, with their file types.
-- uses: mapping_shapes
SELECT mapping_id, requested_at, use_local_names, list_distinct(coalesce(file_types, ['fasta'])) AS types
FROM mapping_files JOIN mapping_shapes USING (mapping_id)
WHERE NOT (shape = 'narrow' AND use_local_names)
    AND len([t FOR t IN coalesce(file_types, []) IF t IS NULL OR t NOT IN ('fasta', 'json', 'bam', 'vcf')]) = 0
