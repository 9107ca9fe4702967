-- Mean delays per airline and month.
SELECT
    airline, year, month,
    CAST(sum(arrival_delay) // nullif(count(arrival_delay), 0) AS BIGINT) AS avg_arrival_delay,
    CAST(sum(departure_delay) // nullif(count(departure_delay), 0) AS BIGINT) AS avg_departure_delay
FROM fact_flight
JOIN dim_airline USING (airline_key)
JOIN dim_date USING (date_key)
GROUP BY ALL
ORDER BY year, month, avg_arrival_delay DESC NULLS LAST
