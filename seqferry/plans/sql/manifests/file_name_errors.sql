-- uses: manifest_cells
WITH names AS (
    SELECT *, count(cell) OVER (PARTITION BY upload_id, column_name, cell) AS n_uses,
        CASE column_name WHEN 'fastq1' THEN '_1.fastq.gz' WHEN 'fastq2' THEN '_2.fastq.gz'
            WHEN 'fastq' THEN '.fastq.gz' ELSE '.bam' END AS ending
    FROM manifest_cells
    WHERE names_file
), found AS (
    SELECT *, 'empty' AS rule, ' cannot be empty' AS complaint FROM names WHERE cell IS NULL
    UNION ALL SELECT *, 'characters', ' can only contain characters (A-Za-z0-9/._-)' FROM names
        WHERE NOT regexp_full_match(cell, '[A-Za-z0-9/._-]+')
    UNION ALL SELECT *, 'suffix', ' must end with ' || ending FROM names WHERE NOT ends_with(cell, ending)
    UNION ALL SELECT *, 'repeated', ' must be unique in the upload CSV' FROM names WHERE n_uses > 1
)
SELECT upload_id, row_no, column_name, rule, 2 AS stage, column_name || complaint AS message FROM found
