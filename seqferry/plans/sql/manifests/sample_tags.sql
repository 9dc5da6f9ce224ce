-- One row per item of each sample's tags cell.
-- uses: listed_samples
SELECT upload_id, row_no, org_id, received_at, unnest(string_split(tags, ':')) AS tag FROM listed_samples
