WITH coded AS (
    SELECT upload_id, content, utc_offset_min, received_at + to_minutes(utc_offset_min) AS local_time,
        list_reduce(
            [('0x' || digit)::BIGINT FOR digit IN regexp_extract_all(sha256(content), '.')],
            lambda rest, digit: (rest * 16 + digit) % (24 ** 7)::BIGINT
        ) AS remainder
    FROM manifests
    WHERE content IS NOT NULL
)
SELECT upload_id,
    'B-' || array_to_string(
        [substr('BCDFGHJKMPQRTVWXY2346789', remainder // (24 ** place)::BIGINT % 24 + 1, 1) FOR place IN range(7)], ''
    ) AS batch_code,
    count(DISTINCT content) OVER (PARTITION BY remainder) > 1 AS collides,
    strftime(local_time, '%Y-%m-%dT%H:%M:%S.%gZ') || if(utc_offset_min < 0, '-', '+')
        || printf('%02d:%02d', abs(utc_offset_min) // 60, abs(utc_offset_min) % 60) AS uploaded_on
FROM coded
