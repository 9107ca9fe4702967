-- The delay that each leg inherited from its aircraft's previous leg, and where the chain began.
WITH legs AS (
    SELECT *
    FROM flights
    WHERE coalesce(cancelled, 0) = 0 AND tail_number IS NOT NULL
        AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
        AND regexp_full_match(departure_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    QUALIFY record_id = max(record_id) OVER (
        PARTITION BY tail_number, year, month, day, departure_time
    )
),
linked AS (
    SELECT
        *,
        lag(record_id) OVER rotation AS previous_record_id,
        CASE
            WHEN lag(destination_airport) OVER rotation = origin_airport
                AND lag(arrival_delay) OVER rotation > 0 AND departure_delay > 0
            THEN least(lag(arrival_delay) OVER rotation, departure_delay)
            ELSE 0
        END AS inherited_delay
    FROM legs
    WINDOW rotation AS (PARTITION BY tail_number, year, month, day ORDER BY departure_time)
)
SELECT
    record_id, tail_number, previous_record_id, inherited_delay,
    arg_max(record_id, departure_time) FILTER (inherited_delay = 0) OVER rotation AS root_record_id
FROM linked
WINDOW rotation AS (PARTITION BY tail_number, year, month, day ORDER BY departure_time)
