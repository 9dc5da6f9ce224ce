SELECT upload_id, path, md5(content) AS md5, sha256(content) AS sha256, count(*) OVER (PARTITION BY content) AS n_copies
FROM (SELECT DISTINCT upload_id, path, content FROM folder_files WHERE content IS NOT NULL)
