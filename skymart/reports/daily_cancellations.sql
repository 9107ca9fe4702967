-- Cancellations per day of the month.
SELECT day, count(*) FILTER (cancelled_flag <> 0) AS daily_cancellations
FROM fact_flight
JOIN dim_date USING (date_key)
GROUP BY ALL
ORDER BY daily_cancellations DESC
