-- The rejected flights, each with the first reason that applies.
WITH judged AS (
    SELECT
        record_id,
        source_year,
        CASE
            WHEN NOT EXISTS (
                FROM airlines WHERE source_year = f.source_year AND iata_code = f.airline
            ) THEN 'unknown_airline'
            WHEN NOT EXISTS (
                FROM airports WHERE source_year = f.source_year AND iata_code = origin_airport
            ) THEN 'unknown_origin'
            WHEN NOT EXISTS (
                FROM airports WHERE source_year = f.source_year AND iata_code = destination_airport
            ) THEN 'unknown_destination'
            WHEN greatest(length(airline), length(origin_airport), length(destination_airport)) > 10
                OR length(tail_number) > 20 OR length(cancellation_reason) > 50
            THEN 'too_long'
            WHEN regexp_full_match(departure_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND NOT regexp_full_match(departure_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
            THEN 'time_out_of_range'
        END AS reason,
        * EXCLUDE (record_id, source_year)
    FROM flights f
)
SELECT * FROM judged WHERE reason IS NOT NULL
