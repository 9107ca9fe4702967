-- The latest version of every flight.
SELECT *
FROM flights
QUALIFY record_id = max(record_id) OVER (
    PARTITION BY
        year, month, day, airline, tail_number, origin_airport, destination_airport, departure_time
)
