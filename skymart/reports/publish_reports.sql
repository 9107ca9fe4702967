-- The number of rows in each of the eight reports.
WITH routes_by_state AS (
    SELECT o.airport AS origin, d.airport AS destination, count(*) AS facts
    FROM fact_flight
    JOIN dim_airport o ON o.airport_key = origin_airport_key
    JOIN dim_airport d ON d.airport_key = dest_airport_key
    GROUP BY o.airport, o.state, d.airport, d.state
),
routes AS (
    SELECT sum(facts) AS facts FROM routes_by_state GROUP BY origin, destination
),
months AS (
    SELECT count(*) AS facts
    FROM fact_flight
    JOIN dim_airline USING (airline_key)
    JOIN dim_date USING (date_key)
    GROUP BY airline, year, month
),
states AS (
    SELECT count(*) AS facts
    FROM fact_flight
    JOIN dim_airport ON airport_key = dest_airport_key
    GROUP BY state
)
SELECT 'route_avg_delay' AS report, count(*) AS row_count FROM routes_by_state WHERE facts > 50
UNION ALL SELECT 'route_total_distance', count(*) FROM routes
UNION ALL SELECT 'route_cancellation_rate', count(*) FROM routes WHERE facts > 50
UNION ALL SELECT 'airline_monthly_delay', count(*) FROM months
UNION ALL SELECT 'airline_monthly_flights', count(*) FROM months
UNION ALL SELECT 'airline_monthly_cancellation_rate', count(*) FROM months WHERE facts > 100
UNION ALL SELECT 'state_cancellation_rate', count(*) FROM states WHERE facts > 50
UNION ALL
SELECT 'daily_cancellations', count(DISTINCT day) FROM fact_flight JOIN dim_date USING (date_key)
