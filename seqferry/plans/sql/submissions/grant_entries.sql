-- The id that each grant gives to each digest.
-- uses: grants
SELECT upload_id, entry ->> 'hash' AS digest, last(entry ->> 'guid' ORDER BY position) AS sample_guid
FROM (SELECT upload_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position FROM grants)
WHERE json_type(entry, '$.hash') = 'VARCHAR' AND json_type(entry, '$.guid') = 'VARCHAR'
GROUP BY ALL
