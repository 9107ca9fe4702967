-- The records that arrive more than a week behind their delivery.
WITH dated AS (
    SELECT
        record_id, source_year,
        CASE WHEN year BETWEEN 1 AND 9999 THEN TRY(make_date(year, month, day)) END AS flight_date
    FROM flights
    WHERE year <= source_year
),
compared AS (
    SELECT
        *,
        max(flight_date) OVER (
            PARTITION BY source_year ORDER BY record_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_date
    FROM dated
)
SELECT *, (newest_date - flight_date)::INTEGER AS days_late FROM compared WHERE days_late > 7
