-- The runs of days in each delivery's year without any record.
WITH calendar AS (
    SELECT source_year, make_date(source_year, 1, 1) + unnest(range(366))::INTEGER AS calendar_date
    FROM (SELECT DISTINCT source_year FROM flights WHERE source_year BETWEEN 1 AND 9999)
),
missing AS (
    SELECT
        *,
        calendar_date
            - (row_number() OVER (PARTITION BY source_year ORDER BY calendar_date))::INTEGER AS run
    FROM calendar c
    WHERE year(calendar_date) = source_year AND NOT EXISTS (
        FROM flights f
        WHERE f.source_year = c.source_year AND f.year = c.source_year
            AND f.month = month(calendar_date) AND f.day = day(calendar_date)
    )
)
SELECT
    source_year, min(calendar_date) AS first_date, max(calendar_date) AS last_date,
    count(*)::INTEGER AS days
FROM missing
GROUP BY source_year, run
