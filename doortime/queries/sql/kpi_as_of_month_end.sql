WITH months AS (
    SELECT DISTINCT date_trunc('month', published_at)::DATE AS month_start FROM measure_updates
), shown AS (
    SELECT month_start, CASE WHEN score_available THEN score_numeric END AS ed_minutes
    FROM (FROM warehouse_measures UNION ALL BY NAME FROM measure_updates)
    SEMI JOIN warehouse_hospitals USING (facility_id)
    JOIN months ON published_at IS NULL OR published_at < month_start + INTERVAL 1 MONTH
    WHERE measure_id = 'OP_18b'
    QUALIFY row_number() OVER (
        PARTITION BY month_start, facility_id
        ORDER BY end_date DESC, start_date DESC, published_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT month_start, count(ed_minutes) AS facilities, avg(ed_minutes) AS avg_minutes,
       median(ed_minutes) AS median_minutes
FROM months LEFT JOIN shown USING (month_start)
GROUP BY month_start
