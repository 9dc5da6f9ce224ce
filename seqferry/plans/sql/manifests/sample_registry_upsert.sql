-- uses: valid_samples
SELECT org_id, batch, sample_name, upload_id, control, country, region, instrument_platform,
    collection_date::TIMESTAMP::DATE AS collection_date, string_split(tags, ':') AS tags,
    min(received_at) OVER sendings AS first_seen_at, max(received_at) OVER sendings AS last_seen_at,
    count(*) OVER sendings AS n_uploads
FROM valid_samples
WHERE org_id IS NOT NULL
WINDOW sendings AS (PARTITION BY org_id, batch, sample_name)
QUALIFY row_number() OVER (sendings ORDER BY received_at DESC, upload_id DESC) = 1
