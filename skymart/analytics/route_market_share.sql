-- Each airline's share of a market, and the market's concentration.
WITH services AS (
    SELECT
        least(o.iata_code, d.iata_code) AS airport_a,
        greatest(o.iata_code, d.iata_code) AS airport_b,
        a.iata_code AS airline_code,
        count(*) AS flights
    FROM fact_flight
    JOIN dim_airline a USING (airline_key)
    JOIN dim_airport o ON o.airport_key = origin_airport_key
    JOIN dim_airport d ON d.airport_key = dest_airport_key
    WHERE cancelled_flag = 0 AND origin_airport_key <> dest_airport_key
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        (sum(flights) OVER (PARTITION BY airport_a, airport_b))::BIGINT AS market_flights,
        100e0 * flights / market_flights AS share_pct
    FROM services
)
SELECT *, sum(share_pct * share_pct) OVER (PARTITION BY airport_a, airport_b) AS concentration
FROM shares
