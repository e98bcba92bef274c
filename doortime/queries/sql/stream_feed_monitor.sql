SELECT published_at::DATE AS published_day, measure_id, count(*) AS updates,
       count(*) FILTER (NOT score_available) AS unavailable_updates,
       count(*) FILTER (lag_seconds > 86400) AS late_updates, max(lag_seconds) AS max_lag_seconds
FROM (SELECT DISTINCT *, (epoch_us(received_at) - epoch_us(published_at)) / 1e6 AS lag_seconds
      FROM measure_updates)
GROUP BY ALL
