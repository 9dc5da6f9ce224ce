-- uses: cleaned_files
SELECT upload_id, count(*) AS n_errors,
    to_json({'submission': {'status': 'failure', 'samples': list(
        {
            'sample': sample_name,
            'error': sample_name || '.reads' || if(mate = 0, '', '_' || mate) || '.fastq.gz is too small (< 100 bytes)'
        }
        ORDER BY mate, row_no
    )}})::VARCHAR AS document
FROM cleaned_files
WHERE strlen(text) < 100
GROUP BY upload_id
