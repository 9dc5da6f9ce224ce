-- DuckDB counts edits in bytes, so each pair is first respelt with one byte per distinct character.
-- uses: place_lookup, subdivisions
WITH spellings AS (
    SELECT country, region, count(*) AS n_rows
    FROM place_lookup
    WHERE alpha_2 IS NOT NULL AND NOT pair_valid
    GROUP BY ALL
), scored AS (
    SELECT country, region, name,
        levenshtein(
            array_to_string([chr(list_position(letters, c)::INTEGER) FOR c IN regexp_extract_all(region, '(?s).')], ''),
            array_to_string([chr(list_position(letters, c)::INTEGER) FOR c IN regexp_extract_all(name, '(?s).')], '')
        )::INTEGER AS distance
    FROM (
        SELECT *, list_distinct(regexp_extract_all(region || name, '(?s).')) AS letters
        FROM spellings JOIN subdivisions ON alpha_3 = country
        WHERE name IS NOT NULL
    )
), best AS (
    FROM scored WHERE distance <= 3 QUALIFY row_number() OVER (PARTITION BY country, region ORDER BY distance, name) = 1
)
SELECT country, region, n_rows, name AS suggestion, distance FROM spellings LEFT JOIN best USING (country, region)
