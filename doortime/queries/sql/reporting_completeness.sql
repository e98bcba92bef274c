SELECT state, measure_id, count(*) AS facilities,
       count(*) FILTER (score_available) AS available,
       count(*) FILTER (NOT score_available) AS unavailable,
       count(*) FILTER (score_available IS NULL) AS never_reported,
       count(*) FILTER (score_available
                        AND (SELECT max(end_date) FROM warehouse_measures) - end_date > 365)
           AS stale,
       available / facilities AS available_share
FROM (
    SELECT facility_id, state,
           unnest(['EDV', 'OP_18a', 'OP_18b', 'OP_18c', 'OP_18d', 'OP_22', 'OP_23']) AS measure_id
    FROM warehouse_hospitals
)
LEFT JOIN {{parts/latest_rows}} USING (facility_id, measure_id)
GROUP BY state, measure_id
