-- The used airlines and airports whose name another used one shares.
WITH ends AS (
    SELECT origin_airport_key AS airport_key FROM fact_flight
    UNION ALL SELECT dest_airport_key FROM fact_flight
),
used AS (
    SELECT 'airline' AS dimension, airline AS name, iata_code, count(*) AS facts
    FROM fact_flight JOIN dim_airline USING (airline_key)
    GROUP BY airline_key, airline, iata_code
    UNION ALL
    SELECT 'airport', airport, iata_code, count(*)
    FROM ends JOIN dim_airport USING (airport_key)
    GROUP BY airport_key, airport, iata_code
)
SELECT *, (100 * facts)::DOUBLE / sum(facts) OVER same_name AS share_pct
FROM used
WINDOW same_name AS (PARTITION BY dimension, name)
QUALIFY count(*) OVER same_name > 1
