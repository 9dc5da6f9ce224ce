-- uses: place_lookup, subdivisions
SELECT upload_id, row_no, 'country' AS column_name, 'unknown' AS rule, 1 AS stage,
    country || ' is not a valid ISO-3166-1 country' AS message
FROM place_lookup
WHERE country IS NOT NULL AND alpha_2 IS NULL
UNION ALL
SELECT upload_id, row_no, 'region', 'unknown', 1, region || ' is not a valid ISO-3166-2 region'
FROM place_lookup ANTI JOIN subdivisions ON name = region
WHERE region IS NOT NULL
UNION ALL
SELECT DISTINCT upload_id, 0, 'region', 'region_country', 2,
    'specified regions are not valid ISO-3166-2 regions for the specified country'
FROM place_lookup
WHERE NOT pair_valid
