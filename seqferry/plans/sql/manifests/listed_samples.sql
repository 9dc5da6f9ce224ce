-- Manifest rows next to what is known of their manifest.
-- uses: manifest_ingest, manifest_shapes
SELECT manifest_ingest.*, header, layout, org_id, command, received_at
FROM manifest_ingest JOIN manifest_shapes USING (upload_id) JOIN manifests USING (upload_id)
