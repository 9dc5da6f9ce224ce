-- uses: manifest_ingest, subdivisions
SELECT upload_id, row_no, country, region, alpha_2, country_name, min(code) AS region_code,
    alpha_2 IS NOT NULL AND (region IS NULL OR count(name) > 0) AS pair_valid
FROM manifest_ingest
LEFT JOIN countries ON countries.alpha_3 = country
LEFT JOIN subdivisions AS part ON part.alpha_3 = country AND part.name = region
GROUP BY upload_id, row_no, country, region, alpha_2, country_name
