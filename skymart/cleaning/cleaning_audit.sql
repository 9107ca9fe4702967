-- How many values the 2015 and 2023 cleaners invent, default or lose.
WITH of_2015 AS (
    SELECT
        2015 AS feed_year,
        count(*) AS total,
        count(*) FILTER (tail_number IS NULL) AS tail_filled,
        count(*) FILTER (hhmm IS NULL) AS time_defaulted,
        count(*) FILTER (hhmm < 0 OR hhmm >= 2400 OR hhmm % 100 >= 60) AS time_wrapped,
        count(*) FILTER (
            cancelled IS DISTINCT FROM 0
            AND (cancellation_reason IN ('A', 'B', 'C', 'D')) IS NOT TRUE
        ) AS reason_unknown
    FROM (SELECT *, TRY_CAST(trunc(departure_time) AS INTEGER) AS hhmm FROM feed_2015)
),
of_2023 AS (
    SELECT
        2023 AS feed_year,
        count(*) AS total,
        count(*) FILTER (coalesce(tail_number, '') IN ('', '0', 'NaN')) AS tail_filled,
        count(*) - count(
            CASE
                WHEN regexp_full_match(flightdate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    AND flightdate NOT LIKE '0000%'
                THEN TRY_CAST(flightdate AS DATE)
            END
        ) AS date_lost,
        count(*) FILTER (iata_code IS NULL) AS airline_lost,
        count(*) - count(*) FILTER (
            distance_type IN ('Short Haul >1500Mi', 'Medium Haul <3000Mi', 'Long Haul <6000Mi')
        ) AS distance_lost,
        count(*) - count(*) FILTER (
            deptime_label IN ('Morning', 'Afternoon', 'Evening', 'Night')
        ) AS time_lost
    FROM feed_2023
    LEFT JOIN carrier_names ON airline_name = airline
)
FROM (UNPIVOT of_2015 ON COLUMNS(* EXCLUDE feed_year) INTO NAME measure VALUE row_count)
UNION ALL
FROM (UNPIVOT of_2023 ON COLUMNS(* EXCLUDE feed_year) INTO NAME measure VALUE row_count)
