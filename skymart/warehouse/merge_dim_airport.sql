-- The airport dimension after the airports of all years have been added.
WITH unseen AS (
    SELECT *
    FROM airports
    WHERE iata_code IS NOT NULL AND iata_code NOT IN (SELECT iata_code FROM dim_airport)
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY source_year, row_id) = 1
)
SELECT airport_key, iata_code, airport, city, state, NULL::INTEGER AS added_year FROM dim_airport
UNION ALL
SELECT
    (SELECT coalesce(max(airport_key), 0) FROM dim_airport)
        + row_number() OVER (ORDER BY source_year, row_id),
    iata_code, airport, city, state, source_year
FROM unseen
