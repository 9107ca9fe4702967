-- The flights that are more than 5% shorter than the great circle, here taken from its chord.
WITH places AS (
    SELECT
        source_year, iata_code,
        cos(radians(latitude)) * cos(radians(longitude)) AS x,
        cos(radians(latitude)) * sin(radians(longitude)) AS y,
        sin(radians(latitude)) AS z
    FROM airports
    QUALIFY row_number() OVER (PARTITION BY source_year, iata_code ORDER BY row_id) = 1
)
SELECT
    record_id, f.source_year, origin_airport, destination_airport, distance,
    2 * 3958.8 * asin(sqrt((o.x - d.x) ^ 2 + (o.y - d.y) ^ 2 + (o.z - d.z) ^ 2) / 2) AS direct_miles
FROM flights f
JOIN places o ON o.source_year = f.source_year AND o.iata_code = origin_airport
JOIN places d ON d.source_year = f.source_year AND d.iata_code = destination_airport
WHERE isfinite(direct_miles) AND distance < 0.95 * direct_miles
