WITH counted AS (
    SELECT facility_id, column_name, value, count(*) AS n
    FROM {{parts/read_source}}
    UNPIVOT (value FOR column_name IN (facility_name, address, city, state, zip_code, county,
                                       telephone_number))
    WHERE facility_id IS NOT NULL
    GROUP BY ALL
)
SELECT facility_id, column_name, count(*) AS distinct_values, sum(n)::BIGINT AS filled_rows,
       first(value ORDER BY n DESC, value) AS commonest_value, max(n) AS commonest_rows
FROM counted
GROUP BY ALL
HAVING count(*) > 1
