-- The narrowest type that holds all values of each column of each CSV file.
WITH markers AS (
    SELECT unnest([
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ]) AS marker
),
split AS (
    SELECT
        *,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE
            WHEN line_text <> ''
                AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
            THEN list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda v: if(v LIKE '"%', replace(v[2:-2], '""', '"'), v)
            )
        END AS fields
    FROM csv_lines
),
cells AS (
    SELECT
        file_name, is_header, len(fields) AS width,
        generate_subscripts(fields, 1) AS position, unnest(fields) AS v
    FROM split
),
present AS (
    SELECT
        *,
        regexp_full_match(v, ' *[+-]?[0-9]+ *') AS is_integer,
        regexp_full_match(v, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AS is_decimal
    FROM cells
    WHERE NOT is_header AND v NOT IN (FROM markers)
)
SELECT
    h.file_name,
    h.position::INTEGER AS position,
    trim(h.v, ' ') AS column_name,
    CASE
        WHEN count(p.v) = 0 THEN 'empty'
        WHEN bool_and(is_integer) THEN 'integer'
        WHEN bool_and(is_decimal) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(p.v) AS values_seen
FROM cells h
LEFT JOIN present p ON p.file_name = h.file_name AND p.position = h.position AND p.width <= h.width
WHERE h.is_header
GROUP BY h.file_name, h.position, h.v
