WITH lines AS (
    SELECT genome_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT genome_id, regexp_split_to_array(fasta, '\r?\n') AS lines FROM genomes)
), numbered AS (
    SELECT *, starts_with(line, '>') AS is_title,
        count(*) FILTER (starts_with(line, '>')) OVER (PARTITION BY genome_id ORDER BY line_no)::INTEGER AS record_no
    FROM lines
), records AS (
    SELECT genome_id, record_no, any_value(line[2:]) FILTER (is_title) AS title,
        regexp_replace(string_agg(if(is_title, '', line), '' ORDER BY line_no), '[\s\v]', '', 'g') AS letters
    FROM numbered
    WHERE record_no > 0
    GROUP BY genome_id, record_no
)
SELECT genome_id, record_no, regexp_extract(title, '^[^ \t]*') AS record_name,
    nullif(trim(title[length(record_name) + 1:], ' ' || chr(9)), '') AS description,
    translate(letters, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS bases,
    length(bases) AS n_bases, length(translate(bases, 'ACGT', '')) AS n_ambiguous
FROM records
