-- Each origin's daily cancellations with a trailing seven-day rate.
WITH days AS (
    SELECT
        iata_code AS origin_code,
        CASE WHEN year BETWEEN 1 AND 9999 THEN TRY(make_date(year, month, day)) END AS flight_date,
        count(*) AS flights,
        count(*) FILTER (cancelled_flag <> 0) AS cancellations
    FROM fact_flight
    JOIN dim_date USING (date_key)
    JOIN dim_airport ON airport_key = origin_airport_key
    WHERE flight_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (sum(flights) OVER seven_days)::BIGINT AS flights_7d,
    (sum(cancellations) OVER seven_days)::BIGINT AS cancellations_7d,
    100e0 * cancellations_7d / flights_7d AS rate_7d
FROM days
WINDOW seven_days AS (PARTITION BY origin_code ORDER BY flight_date RANGE INTERVAL 6 DAYS PRECEDING)
