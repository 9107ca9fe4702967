-- Flights per airline and month.
SELECT airline, year, month, count(*) AS total_flights
FROM fact_flight
JOIN dim_airline USING (airline_key)
JOIN dim_date USING (date_key)
GROUP BY ALL
ORDER BY year, month, total_flights DESC
