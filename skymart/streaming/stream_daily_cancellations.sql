-- Cancellations per origin and date once all flights have arrived.
SELECT
    origin_airport,
    CASE WHEN year BETWEEN 1 AND 9999 THEN TRY(make_date(year, month, day)) END AS flight_date,
    count(*) AS flights,
    count(*) FILTER (cancelled <> 0) AS cancellations,
    100e0 * count(*) FILTER (cancelled <> 0) / count(*) AS cancellation_rate
FROM flights
WHERE origin_airport IS NOT NULL AND flight_date IS NOT NULL
GROUP BY ALL
