-- Nulls, distinct values and range of each canonical column per year.
WITH as_text AS (
    SELECT source_year, COLUMNS(* EXCLUDE (record_id, source_year))::VARCHAR FROM flights
),
cells AS (
    SELECT
        *,
        CASE
            WHEN column_name IN (
                'year', 'month', 'day', 'distance', 'arrival_delay', 'departure_delay', 'cancelled'
            ) THEN TRY_CAST(v AS INTEGER)
            ELSE length(v)::INTEGER
        END AS size
    FROM as_text UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE source_year)))
)
SELECT
    source_year, column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
    count(DISTINCT v) AS distinct_count, min(size) AS min_value, max(size) AS max_value
FROM cells
GROUP BY ALL
