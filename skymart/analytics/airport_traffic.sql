-- Flown traffic of every airport in both its roles.
WITH visits AS (
    SELECT *, unnest(list_distinct([origin_airport_key, dest_airport_key])) AS airport_key
    FROM fact_flight
    WHERE cancelled_flag = 0
),
traffic AS (
    SELECT
        iata_code,
        airport,
        count(*) FILTER (origin_airport_key = airport_key) AS departures,
        count(*) FILTER (dest_airport_key = airport_key) AS arrivals,
        count(DISTINCT dest_airport_key) FILTER (origin_airport_key = airport_key) AS destinations,
        count(DISTINCT airline_key) AS airlines
    FROM dim_airport
    LEFT JOIN visits USING (airport_key)
    GROUP BY iata_code, airport
)
SELECT *, (rank() OVER (ORDER BY departures + arrivals DESC))::INTEGER AS traffic_rank FROM traffic
