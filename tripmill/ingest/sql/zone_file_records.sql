-- The lines after the header that have four fields, with the fields unquoted.
WITH split AS (
    SELECT line_no,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda field: nullif(if(field LIKE '"%"', field[2:-2].replace('""', '"'), field), '')
           ) AS fields
    FROM zone_csv
    WHERE line_no > (SELECT min(line_no) FROM zone_csv WHERE trim(line_text) <> '')
)
SELECT line_no, fields[1] AS id, fields[2] AS borough, fields[3] AS zone, fields[4] AS service_zone
FROM split
WHERE len(fields) = 4
