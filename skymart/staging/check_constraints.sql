-- Each year's violations of the eleven staging rules.
WITH judged AS (
    SELECT
        source_year,
        iata_code IS NULL AS airline_code_null,
        count(iata_code) OVER (PARTITION BY source_year, iata_code) > 1 AS airline_code_repeated,
        length(iata_code) > 10 OR length(airline) > 100 AS airline_too_long
    FROM airlines
    UNION ALL BY NAME
    SELECT
        source_year,
        iata_code IS NULL AS airport_code_null,
        count(iata_code) OVER (PARTITION BY source_year, iata_code) > 1 AS airport_code_repeated,
        length(iata_code) > 10 OR length(airport) > 100
            OR length(city) > 50 OR length(state) > 50 AS airport_too_long
    FROM airports
    UNION ALL BY NAME
    SELECT
        source_year,
        airline IS NOT NULL AND NOT EXISTS (
            FROM airlines WHERE source_year = f.source_year AND iata_code = f.airline
        ) AS unknown_airline,
        origin_airport IS NOT NULL AND NOT EXISTS (
            FROM airports WHERE source_year = f.source_year AND iata_code = origin_airport
        ) AS unknown_origin,
        destination_airport IS NOT NULL AND NOT EXISTS (
            FROM airports WHERE source_year = f.source_year AND iata_code = destination_airport
        ) AS unknown_destination,
        greatest(length(airline), length(origin_airport), length(destination_airport)) > 10
            OR length(tail_number) > 20 OR length(cancellation_reason) > 50 AS flight_too_long,
        regexp_full_match(departure_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND NOT regexp_full_match(departure_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            AS time_out_of_range
    FROM flights f
),
counted AS (
    SELECT source_year, count(nullif(COLUMNS(* EXCLUDE source_year), false))
    FROM judged
    GROUP BY source_year
)
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE source_year) INTO NAME rule VALUE violations)
