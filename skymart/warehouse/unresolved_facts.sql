-- The flights that a load skips, with a flag for each key that does not resolve.
WITH loaded AS (
    SELECT source_year FROM airlines INTERSECT SELECT source_year FROM airports
),
known_airlines AS (
    SELECT iata_code, min(source_year) AS since
    FROM airlines JOIN loaded USING (source_year)
    GROUP BY ALL
),
known_airports AS (
    SELECT iata_code, min(source_year) AS since
    FROM airports JOIN loaded USING (source_year)
    GROUP BY ALL
)
SELECT
    record_id, source_year, airline, origin_airport, destination_airport,
    year IS NULL OR month IS NULL OR day IS NULL AS no_date,
    (a.since <= source_year) IS NOT TRUE AS no_airline,
    (o.since <= source_year) IS NOT TRUE AS no_origin,
    (d.since <= source_year) IS NOT TRUE AS no_destination
FROM flights
JOIN loaded USING (source_year)
LEFT JOIN known_airlines a ON a.iata_code = airline
LEFT JOIN known_airports o ON o.iata_code = origin_airport
LEFT JOIN known_airports d ON d.iata_code = destination_airport
WHERE no_date OR no_airline OR no_origin OR no_destination
