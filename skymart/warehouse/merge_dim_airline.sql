-- The airline dimension after the airlines of all years have been added.
WITH unseen AS (
    SELECT *
    FROM airlines
    WHERE iata_code IS NOT NULL AND iata_code NOT IN (SELECT iata_code FROM dim_airline)
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY source_year, row_id) = 1
)
SELECT airline_key, iata_code, airline, NULL::INTEGER AS added_year FROM dim_airline
UNION ALL
SELECT
    (SELECT coalesce(max(airline_key), 0) FROM dim_airline)
        + row_number() OVER (ORDER BY source_year, row_id),
    iata_code, airline, source_year
FROM unseen
