WITH merged AS (
    SELECT * EXCLUDE (update_id, published_at, received_at)
    FROM (FROM warehouse_hospitals UNION ALL BY NAME FROM hospital_updates)
    QUALIFY row_number() OVER (PARTITION BY facility_id
                               ORDER BY published_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT m.*,
       CASE WHEN w.facility_id IS NULL THEN 'inserted'
            WHEN m IS DISTINCT FROM w THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM merged m LEFT JOIN warehouse_hospitals w ON m.facility_id = w.facility_id
