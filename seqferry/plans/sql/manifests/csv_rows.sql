-- The data records of all CSV files, with null tokens made null.
-- uses: csv_files
SELECT source, id, header, row_no::INTEGER AS row_no,
    [
        CASE WHEN NOT list_contains(
            ['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null',
             'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'], cell
        ) THEN cell END
        FOR cell IN cells
    ] AS cells
FROM (
    SELECT source, id, records[1] AS header, unnest(records) AS cells, generate_subscripts(records, 1) - 1 AS row_no
    FROM csv_files
)
WHERE row_no > 0
