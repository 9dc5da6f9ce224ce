-- One row per country and entry of its list of subdivisions.
SELECT alpha_3, part.code, part.name FROM (SELECT alpha_3, unnest(countries.subdivisions) AS part FROM countries)
