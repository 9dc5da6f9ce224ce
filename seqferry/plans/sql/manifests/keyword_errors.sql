-- uses: manifest_cells
SELECT upload_id, row_no, column_name, 'keyword' AS rule, 1 AS stage,
    CASE column_name
        WHEN 'control' THEN cell || ' in the control field is not valid: '
            || 'field must be either empty or contain the one of the keywords positive or negative'
        WHEN 'instrument_platform' THEN 'instrument_platform can only contain one of the keywords Illumina or Nanopore'
        ELSE column_name || ' can only contain the keyword ' || words[1] END AS message
FROM manifest_cells
JOIN (
    VALUES ('host', ['human']), ('specimen_organism', ['SARS-CoV-2']), ('primer_scheme', ['auto']),
        ('instrument_platform', ['Illumina', 'Nanopore']), ('control', ['positive', 'negative'])
) AS keywords (column_name, words) USING (column_name)
WHERE NOT list_contains(words, cell)
