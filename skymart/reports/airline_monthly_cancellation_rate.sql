-- Cancellation rate per airline and busy month.
SELECT
    airline, year, month,
    100e0 * count(*) FILTER (cancelled_flag <> 0) / count(*) AS cancellation_rate
FROM fact_flight
JOIN dim_airline USING (airline_key)
JOIN dim_date USING (date_key)
GROUP BY ALL
HAVING count(*) > 100
ORDER BY year, month, cancellation_rate DESC
