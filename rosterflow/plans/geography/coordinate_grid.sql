WITH zoomed AS (
    SELECT *, unnest([1, 8, 64]) AS cells_per_degree
    FROM served_profiles
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), by_country AS (
    SELECT cells_per_degree, floor(latitude::DOUBLE * cells_per_degree)::INTEGER AS cell_y,
           floor(longitude::DOUBLE * cells_per_degree)::INTEGER AS cell_x,
           country, count(*) AS people
    FROM zoomed
    GROUP BY ALL
)
SELECT cells_per_degree, cell_y, cell_x, sum(people)::BIGINT AS profiles,
       count(country) AS countries,
       first(country ORDER BY people DESC, country) FILTER (country IS NOT NULL) AS top_country
FROM by_country
GROUP BY cells_per_degree, cell_y, cell_x
