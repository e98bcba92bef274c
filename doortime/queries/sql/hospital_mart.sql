SELECT *,
       CASE WHEN ed_minutes IS NOT NULL
            THEN rank() OVER (ORDER BY ed_minutes DESC NULLS LAST) END AS national_rank,
       CASE WHEN ed_minutes IS NOT NULL
            THEN rank() OVER (PARTITION BY state ORDER BY ed_minutes DESC NULLS LAST)
       END AS state_rank
FROM {{dim_hospital}} LEFT JOIN {{pivot_measures}} USING (facility_id)
