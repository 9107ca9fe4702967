-- What becomes of each year's rows in a load of an empty warehouse.
WITH loaded AS (
    SELECT source_year FROM airlines INTERSECT SELECT source_year FROM airports
),
known_airlines AS (
    SELECT iata_code, min(source_year) AS since
    FROM airlines JOIN loaded USING (source_year)
    GROUP BY ALL
),
known_airports AS (
    SELECT iata_code, min(source_year) AS since
    FROM airports JOIN loaded USING (source_year)
    GROUP BY ALL
),
facts AS (
    SELECT source_year, count(*) AS facts
    FROM flights
    JOIN loaded USING (source_year)
    JOIN known_airlines a ON a.iata_code = airline
    JOIN known_airports o ON o.iata_code = origin_airport
    JOIN known_airports d ON d.iata_code = destination_airport
    WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
        AND source_year >= greatest(a.since, o.since, d.since)
    GROUP BY ALL
),
delivered AS (
    SELECT
        source_year,
        count(*) AS records,
        count(*) - count(*) FILTER (
            regexp_full_match(departure_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?')
        ) AS bad_times
    FROM flights
    GROUP BY ALL
),
years AS (
    SELECT source_year FROM flights
    UNION SELECT source_year FROM airlines
    UNION SELECT source_year FROM airports
),
outcomes AS (
    SELECT
        source_year,
        CASE
            WHEN source_year NOT IN (SELECT source_year FROM airlines) THEN 'no airlines are staged'
            WHEN source_year NOT IN (SELECT source_year FROM airports) THEN 'no airports are staged'
        END AS error
    FROM years
)
SELECT
    source_year,
    if(error IS NULL, 'loaded', 'failed') AS status,
    coalesce(records, 0) AS staged,
    coalesce(facts, 0) AS inserted,
    if(error IS NULL, staged - inserted, 0) AS skipped,
    if(error IS NULL, coalesce(bad_times, 0), 0) AS invalid_times,
    (sum(coalesce(facts, 0)) OVER (ORDER BY source_year))::BIGINT AS total_facts,
    error
FROM outcomes
LEFT JOIN delivered USING (source_year)
LEFT JOIN facts USING (source_year)
