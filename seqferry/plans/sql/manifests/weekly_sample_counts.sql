-- uses: sample_registry_upsert
WITH weeks AS (
    SELECT country, date_trunc('week', collection_date)::DATE AS week_start, count(*) AS n_samples,
        count(*) FILTER (instrument_platform = 'Nanopore') AS n_nanopore, count(DISTINCT org_id) AS n_orgs,
        avg(first_seen_at::DATE - collection_date) AS mean_delay_days
    FROM sample_registry_upsert
    WHERE control IS NULL
    GROUP BY ALL
)
SELECT *,
    sum(n_samples) OVER (PARTITION BY country ORDER BY week_start RANGE INTERVAL 21 DAYS PRECEDING)::BIGINT
        AS n_four_weeks
FROM weeks
