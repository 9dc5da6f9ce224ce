-- uses: csv_rows
SELECT id AS upload_id, row_no,
    cells[list_position(header, 'batch')] AS batch,
    cells[list_position(header, 'run_number')] AS run_number,
    cells[list_position(header, 'sample_name')] AS sample_name,
    cells[list_position(header, 'fastq')] AS fastq,
    cells[list_position(header, 'fastq1')] AS fastq1,
    cells[list_position(header, 'fastq2')] AS fastq2,
    cells[list_position(header, 'bam')] AS bam,
    cells[list_position(header, 'control')] AS control,
    cells[list_position(header, 'collection_date')] AS collection_date,
    cells[list_position(header, 'tags')] AS tags,
    cells[list_position(header, 'country')] AS country,
    cells[list_position(header, 'region')] AS region,
    cells[list_position(header, 'district')] AS district,
    cells[list_position(header, 'specimen_organism')] AS specimen_organism,
    cells[list_position(header, 'host')] AS host,
    cells[list_position(header, 'instrument_platform')] AS instrument_platform,
    cells[list_position(header, 'primer_scheme')] AS primer_scheme
FROM csv_rows
WHERE source = 'manifest'
