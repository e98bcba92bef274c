SELECT *, rank() OVER worst_first AS target_rank,
       sum(excess_minutes) OVER worst_first / sum(excess_minutes) OVER () AS cumulative_share
FROM (
    SELECT facility_id, state, ed_minutes, cases,
           (ed_minutes - median(ed_minutes) OVER ()) * cases AS excess_minutes
    FROM {{parts/weighted_hospitals}}
)
WHERE excess_minutes > 0
WINDOW worst_first AS (ORDER BY excess_minutes DESC)
