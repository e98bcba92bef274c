WITH missing AS (
    SELECT facility_id, measure_id, year(end_date)::INTEGER AS end_year,
           count(*) OVER (PARTITION BY measure_id, year(end_date)) AS missing_rows,
           list_distinct([trim(piece, ' ') FOR piece IN string_split(footnote, ',')
                          IF trim(piece, ' ') <> '']) AS codes
    FROM warehouse_measures
    WHERE NOT score_available
)
SELECT measure_id, end_year, footnote_code, count(*) AS row_count,
       count(DISTINCT facility_id) AS facilities, count(*) / min(missing_rows) AS share
FROM (SELECT *, unnest(CASE WHEN len(codes) > 0 THEN codes ELSE [NULL] END) AS footnote_code
      FROM missing)
GROUP BY ALL
