-- The airline routes with at least 0.2% of all flights that have their three codes.
SELECT airline, origin_airport, destination_airport, count(*) AS flights
FROM flights
WHERE airline IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY airline, origin_airport, destination_airport
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
