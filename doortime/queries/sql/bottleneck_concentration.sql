SELECT state, count(*) AS facilities, count(*) FILTER (slow) AS slow_facilities,
       slow_facilities / facilities AS slow_rate,
       slow_facilities / nullif(sum(slow_facilities) OVER (), 0) AS share_of_slow
FROM (
    SELECT state, 10 * national_rank <= count(*) OVER () AS slow
    FROM {{hospital_mart}}
    WHERE ed_minutes IS NOT NULL
)
GROUP BY state
