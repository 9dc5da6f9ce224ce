WITH RECURSIVE holdings AS (
    SELECT DISTINCT upload_id, checksum FROM folder_files SEMI JOIN manifests USING (upload_id) WHERE size_bytes >= 100
), links AS (
    SELECT DISTINCT one.upload_id AS a, other.upload_id AS b
    FROM holdings AS one JOIN holdings AS other USING (checksum)
), reach (upload_id, member) AS (
    SELECT upload_id, upload_id FROM manifests
    UNION
    SELECT upload_id, b FROM reach JOIN links ON a = member
)
SELECT upload_id, min(member) AS family_id, count(*) AS family_size,
    row_number() OVER (PARTITION BY min(member) ORDER BY received_at DESC, upload_id DESC) = 1 AS is_latest
FROM reach JOIN manifests USING (upload_id)
GROUP BY upload_id, received_at
