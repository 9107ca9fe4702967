-- Each year's lookup rows: delivered, bad and staged.
WITH lookup_rows AS (
    SELECT
        source_year, 'airline' AS kind,
        iata_code IS NULL OR count(*) OVER (PARTITION BY source_year, iata_code) > 1
            OR length(iata_code) > 10 OR length(airline) > 100 AS is_bad
    FROM airlines
    UNION ALL
    SELECT
        source_year, 'airport',
        iata_code IS NULL OR count(*) OVER (PARTITION BY source_year, iata_code) > 1
            OR length(iata_code) > 10 OR length(airport) > 100
            OR length(city) > 50 OR length(state) > 50
    FROM airports
)
SELECT
    source_year,
    count(*) FILTER (kind = 'airline') AS airline_rows,
    count(*) FILTER (kind = 'airport') AS airport_rows,
    count(*) FILTER (kind = 'airline' AND is_bad) AS bad_airlines,
    count(*) FILTER (kind = 'airport' AND is_bad) AS bad_airports,
    if(airport_rows > 0 AND bad_airlines = 0, airline_rows, 0) AS airlines_staged,
    if(airlines_staged > 0 AND bad_airports = 0, airport_rows, 0) AS airports_staged
FROM lookup_rows
GROUP BY source_year
