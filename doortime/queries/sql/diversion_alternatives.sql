WITH hospitals AS (FROM {{parts/weighted_hospitals}} WHERE county <> 'UNKNOWN')
SELECT h.facility_id, state, county, h.ed_minutes, count(*) AS faster_neighbours,
       first(n.facility_id ORDER BY n.ed_minutes, n.facility_id) AS alternative_id,
       h.ed_minutes - min(n.ed_minutes) AS minutes_saved
FROM hospitals h JOIN hospitals n USING (state, county)
WHERE n.ed_minutes < h.ed_minutes
GROUP BY h.facility_id, state, county, h.ed_minutes
