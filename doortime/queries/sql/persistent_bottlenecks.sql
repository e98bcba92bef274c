WITH reports AS (
    SELECT *, 10 * rank() OVER (period ORDER BY score_minutes DESC) <= count(*) OVER period AS slow
    FROM {{parts/time_scores}}
    WHERE measure_id = 'OP_18b'
    WINDOW period AS (PARTITION BY start_date, end_date)
), histories AS (
    -- A history such as "SS.SSS" has the streaks "SS" and "SSS".
    SELECT facility_id, count(*) AS observations, count(*) FILTER (slow) AS slow_periods,
           string_split(string_agg(CASE WHEN slow THEN 'S' ELSE '.' END, ''
                                   ORDER BY end_date, start_date), '.') AS streaks
    FROM reports
    GROUP BY facility_id
)
SELECT facility_id, observations, slow_periods, length(list_max(streaks)) AS longest_streak,
       length(streaks[-1]) AS current_streak
FROM histories
WHERE longest_streak >= 3
