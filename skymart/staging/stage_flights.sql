-- The listed flights of the years that break no staging rule, numbered within each year.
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
),
kept AS (
    SELECT f.* REPLACE (
        CASE
            WHEN regexp_full_match(departure_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN departure_time
        END AS departure_time,
        (cancelled <> 0)::INTEGER AS cancelled
    )
    FROM flights f
    SEMI JOIN airlines a ON a.source_year = f.source_year AND a.iata_code = f.airline
    SEMI JOIN airports o ON o.source_year = f.source_year AND o.iata_code = f.origin_airport
    SEMI JOIN airports d ON d.source_year = f.source_year AND d.iata_code = f.destination_airport
),
refused AS (
    SELECT source_year FROM lookup_rows WHERE is_bad
    UNION
    SELECT source_year
    FROM kept
    WHERE length(tail_number) > 20 OR length(cancellation_reason) > 50
        OR departure_time[1:2] > '23' OR departure_time[4:5] > '59' OR departure_time[7:8] > '59'
)
SELECT
    record_id,
    source_year,
    row_number() OVER (PARTITION BY source_year ORDER BY record_id) AS flight_id,
    * EXCLUDE (record_id, source_year)
FROM kept
WHERE source_year NOT IN (FROM refused)
