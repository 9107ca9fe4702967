-- The 2022 feed with its two delays in words.
WITH markers AS (
    SELECT unnest([
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ]) AS marker
),
delays AS (
    SELECT
        v,
        CASE
            WHEN v IS NULL OR v IN (FROM markers) THEN 0
            WHEN regexp_full_match(v, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(v AS DOUBLE)
        END AS delay
    FROM (SELECT arrival_delay AS v FROM feed_2022 UNION SELECT departure_delay FROM feed_2022)
),
words AS (
    SELECT
        v,
        CASE
            WHEN delay IS NULL OR abs(delay) >= pow(2, 63) THEN 'Unknown'
            WHEN delay = 0 THEN 'On time'
            ELSE TRY_CAST(trunc(abs(delay)) AS BIGINT)
                || if(delay < 0, ' minutes early', ' minutes late')
        END AS label
    FROM delays
)
SELECT f.* REPLACE (a.label AS arrival_delay, d.label AS departure_delay)
FROM feed_2022 f
JOIN words a ON a.v IS NOT DISTINCT FROM f.arrival_delay
JOIN words d ON d.v IS NOT DISTINCT FROM f.departure_delay
