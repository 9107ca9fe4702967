-- The canonical records that were delivered more than once.
SELECT
    min(record_id) AS first_record_id, max(record_id) AS last_record_id,
    count(*) AS copies, count(DISTINCT source_year) AS source_years,
    year, month, day, airline, tail_number, origin_airport, destination_airport, distance,
    arrival_delay, departure_delay, departure_time, cancelled, cancellation_reason
FROM flights
GROUP BY ALL
HAVING count(*) > 1
