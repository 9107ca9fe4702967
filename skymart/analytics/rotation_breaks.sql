-- The legs that leave from another airport than their aircraft last landed at that day.
WITH legs AS (
    SELECT *
    FROM flights
    WHERE coalesce(cancelled, 0) = 0 AND upper(trim(tail_number)) NOT IN ('', '0', 'NAN', 'UNKNOWN')
        AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
        AND regexp_full_match(departure_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    QUALIFY record_id = max(record_id) OVER (
        PARTITION BY tail_number, year, month, day, departure_time
    )
)
SELECT
    record_id, lag(record_id) OVER rotation AS previous_record_id, tail_number, year, month, day,
    lag(destination_airport) OVER rotation AS landed_at, origin_airport AS left_from
FROM legs
WINDOW rotation AS (PARTITION BY tail_number, year, month, day ORDER BY departure_time)
QUALIFY landed_at <> left_from
