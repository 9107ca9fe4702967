-- Departure punctuality per origin and part of the day.
SELECT
    iata_code AS origin_code,
    CASE
        WHEN regexp_matches(departure_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') IS NOT TRUE
        THEN 'Unknown'
        WHEN departure_time[1:2] BETWEEN '05' AND '11' THEN 'Morning'
        WHEN departure_time[1:2] BETWEEN '12' AND '16' THEN 'Afternoon'
        WHEN departure_time[1:2] BETWEEN '17' AND '20' THEN 'Evening'
        ELSE 'Night'
    END AS period,
    count(*) AS flights,
    count(departure_delay) AS measured,
    CAST(sum(departure_delay) // nullif(measured, 0) AS BIGINT) AS avg_departure_delay,
    100e0 * count(*) FILTER (departure_delay < 15) / nullif(measured, 0) AS on_time_pct
FROM fact_flight
JOIN dim_airport ON airport_key = origin_airport_key
WHERE cancelled_flag = 0
GROUP BY origin_code, period
