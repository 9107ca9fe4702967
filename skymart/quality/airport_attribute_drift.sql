-- The versions of each airport's details, with the departures under each.
WITH yearly AS (
    SELECT *
    FROM airports
    WHERE iata_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iata_code, source_year ORDER BY row_id) = 1
),
changes AS (
    SELECT *
    FROM yearly
    WINDOW history AS (PARTITION BY iata_code ORDER BY source_year)
    QUALIFY [airport, city, state] IS DISTINCT FROM lag([airport, city, state]) OVER history
),
versions AS (
    SELECT
        iata_code, (row_number() OVER history)::INTEGER AS version, airport, city, state,
        source_year AS valid_from, lead(source_year) OVER history AS valid_to
    FROM changes
    WINDOW history AS (PARTITION BY iata_code ORDER BY source_year)
)
SELECT
    v.*,
    count(*) FILTER (
        source_year >= valid_from AND (source_year < valid_to OR valid_to IS NULL)
    ) AS departures
FROM versions v
LEFT JOIN flights ON origin_airport = iata_code
GROUP BY ALL
