-- Each airline's monthly cancellations by reason.
WITH reasons AS (
    SELECT *, CASE WHEN cancelled_flag <> 0 THEN coalesce(cancel_reason, '') END AS reason
    FROM fact_flight
)
SELECT
    iata_code AS airline_code, year, month,
    count(*) AS flights,
    count(reason) AS cancellations,
    count(*) FILTER (reason = 'Carrier') AS carrier,
    count(*) FILTER (reason = 'Weather') AS weather,
    count(*) FILTER (reason = 'National Air System') AS national_air_system,
    count(*) FILTER (reason = 'Security') AS security,
    count(*) FILTER (
        reason NOT IN ('Carrier', 'Weather', 'National Air System', 'Security')
    ) AS other
FROM reasons
JOIN dim_airline USING (airline_key)
JOIN dim_date USING (date_key)
GROUP BY ALL
