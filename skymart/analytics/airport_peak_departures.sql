-- Each origin's busiest sliding hour in every month.
WITH departures AS (
    SELECT
        iata_code AS origin_code, year, month,
        CASE WHEN year BETWEEN 1 AND 9999 THEN TRY(make_date(year, month, day)) END AS flight_date,
        departure_time[1:5] AS clock
    FROM fact_flight
    JOIN dim_date USING (date_key)
    JOIN dim_airport ON airport_key = origin_airport_key
    WHERE cancelled_flag = 0 AND flight_date IS NOT NULL
        AND regexp_matches(departure_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
),
loads AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY origin_code ORDER BY flight_date + TRY_CAST(clock || ':00' AS TIME)
            RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTES FOLLOWING
        ) AS peak_departures
    FROM departures
)
SELECT origin_code, year, month, peak_departures, flight_date AS peak_date, clock AS peak_time
FROM loads
QUALIFY row_number() OVER (
    PARTITION BY origin_code, year, month ORDER BY peak_departures DESC, flight_date, clock
) = 1
