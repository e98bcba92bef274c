SELECT CASE grouping(state, county) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'national' END
           AS grain,
       state, county, count(*) AS facilities, coalesce(sum(cases), 0)::BIGINT AS cases,
       avg(ed_minutes) AS avg_minutes,
       sum(ed_minutes * cases) / nullif(sum(cases), 0) AS weighted_minutes
FROM {{parts/weighted_hospitals}}
GROUP BY ROLLUP (state, county)
