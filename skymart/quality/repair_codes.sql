-- The dropped flights that are listed once their unlisted codes are trimmed and in upper case.
WITH spellings AS (
    SELECT
        *,
        list_transform([airline, origin_airport, destination_airport], lambda code: translate(
            trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        )) AS tidy
    FROM flights
),
airline_codes AS (SELECT DISTINCT source_year, iata_code FROM airlines),
airport_codes AS (SELECT DISTINCT source_year, iata_code FROM airports),
tidied AS (
    SELECT f.* EXCLUDE (tidy) REPLACE (
        coalesce(a.iata_code, tidy[1]) AS airline,
        coalesce(o.iata_code, tidy[2]) AS origin_airport,
        coalesce(d.iata_code, tidy[3]) AS destination_airport
    )
    FROM spellings f
    LEFT JOIN airline_codes a ON a.source_year = f.source_year AND a.iata_code = airline
    LEFT JOIN airport_codes o ON o.source_year = f.source_year AND o.iata_code = origin_airport
    LEFT JOIN airport_codes d ON d.source_year = f.source_year AND d.iata_code = destination_airport
    WHERE a.iata_code IS NULL OR o.iata_code IS NULL OR d.iata_code IS NULL
)
SELECT f.*
FROM tidied f
SEMI JOIN airlines a ON a.source_year = f.source_year AND a.iata_code = f.airline
SEMI JOIN airports o ON o.source_year = f.source_year AND o.iata_code = f.origin_airport
SEMI JOIN airports d ON d.source_year = f.source_year AND d.iata_code = f.destination_airport
