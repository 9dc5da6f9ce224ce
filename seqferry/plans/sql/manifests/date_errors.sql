-- uses: listed_samples
WITH dates AS (
    SELECT upload_id, row_no, collection_date, received_at,
        CASE WHEN regexp_full_match(collection_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND collection_date >= '0001' THEN try_cast(collection_date AS TIMESTAMP) END AS moment
    FROM listed_samples
    WHERE 'collection_date' IN header
), found AS (
    SELECT upload_id, row_no, 'early' AS rule FROM dates WHERE moment <= DATE '2019-01-01'
    UNION SELECT upload_id, row_no, 'future' FROM dates WHERE moment > received_at::DATE
    UNION SELECT upload_id, row_no, 'malformed' FROM dates WHERE moment IS NULL AND collection_date IS NOT NULL
    UNION SELECT upload_id, 0, 'not_date_only' FROM dates WHERE moment IS NULL OR moment::TIME != TIME '00:00:00'
)
SELECT upload_id, row_no, 'collection_date' AS column_name, rule, 1 AS stage,
    CASE rule WHEN 'early' THEN 'collection_date cannot be before 2019-01-01'
        WHEN 'future' THEN 'collection_date cannot be in the future'
        ELSE 'collection_date must be in form YYYY-MM-DD and cannot include the time' END AS message
FROM found
