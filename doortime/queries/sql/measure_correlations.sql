WITH ids AS (
    SELECT unnest(['OP_18a', 'OP_18b', 'OP_18c', 'OP_18d', 'OP_22', 'OP_23']) AS id
), reported AS (
    SELECT facility_id, measure_id,
           CASE WHEN measure_id IN ('OP_22', 'OP_23') THEN number ELSE minutes END AS value
    FROM {{parts/latest_rows}} SEMI JOIN warehouse_hospitals USING (facility_id)
    WHERE value IS NOT NULL
), both_reported AS (
    SELECT a.measure_id AS measure_a, b.measure_id AS measure_b, a.value AS x, b.value AS y
    FROM reported a JOIN reported b USING (facility_id)
)
SELECT measure_a, measure_b, count(x) AS facilities,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (SELECT a.id AS measure_a, b.id AS measure_b FROM ids a JOIN ids b ON a.id < b.id)
LEFT JOIN both_reported USING (measure_a, measure_b)
GROUP BY measure_a, measure_b
