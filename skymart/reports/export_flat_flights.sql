-- The facts with all dimension attributes. CSV cannot tell empty text from null.
SELECT
    flight_id, year, month, day,
    nullif(a.iata_code, '') AS airline_code, nullif(a.airline, '') AS airline,
    nullif(o.iata_code, '') AS origin_code, nullif(o.airport, '') AS origin,
    nullif(o.city, '') AS origin_city, nullif(o.state, '') AS origin_state,
    nullif(d.iata_code, '') AS destination_code, nullif(d.airport, '') AS destination,
    nullif(d.city, '') AS destination_city, nullif(d.state, '') AS destination_state,
    distance, arrival_delay, departure_delay, cancelled_flag,
    nullif(departure_time, '') AS departure_time, nullif(cancel_reason, '') AS cancel_reason
FROM fact_flight
JOIN dim_date USING (date_key)
JOIN dim_airline a USING (airline_key)
JOIN dim_airport o ON o.airport_key = origin_airport_key
JOIN dim_airport d ON d.airport_key = dest_airport_key
