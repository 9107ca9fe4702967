-- The codes that a year's lookups lack, with hints for their repair.
WITH used AS (
    SELECT source_year, 'airline' AS role, airline AS code FROM flights
    UNION ALL SELECT source_year, 'origin', origin_airport FROM flights
    UNION ALL SELECT source_year, 'destination', destination_airport FROM flights
),
listed AS (
    SELECT source_year, 'airline' AS role, iata_code AS code FROM airlines
    UNION SELECT source_year, unnest(['origin', 'destination']), iata_code FROM airports
),
unlisted AS (
    SELECT source_year, role, code, count(*) AS flights
    FROM used
    ANTI JOIN listed USING (source_year, role, code)
    GROUP BY ALL
)
SELECT
    u.*,
    EXISTS (FROM listed l WHERE l.role = u.role AND l.code = u.code) AS listed_other_year,
    tidy.code AS suggested_code
FROM unlisted u
LEFT JOIN listed tidy ON tidy.source_year = u.source_year AND tidy.role = u.role
    AND tidy.code = translate(
        trim(u.code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    )
