-- The facts once all flights have arrived.
SELECT
    record_id,
    source_year,
    year::BIGINT * 10000 + month::BIGINT * 100 + day AS date_key,
    date_key NOT IN (SELECT stored.date_key FROM dim_date stored) AS new_date,
    airline_key,
    o.airport_key AS origin_airport_key,
    d.airport_key AS dest_airport_key,
    distance,
    arrival_delay,
    departure_delay,
    (coalesce(cancelled, 0) <> 0)::INTEGER AS cancelled_flag
FROM flights f
JOIN dim_airline a ON a.iata_code = f.airline
JOIN dim_airport o ON o.iata_code = f.origin_airport
JOIN dim_airport d ON d.iata_code = f.destination_airport
WHERE date_key IS NOT NULL
