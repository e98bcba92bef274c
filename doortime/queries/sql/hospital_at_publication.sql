SELECT DISTINCT published_at, update_id, u.facility_id, measure_id, start_date, end_date, score_raw,
       version_no, facility_name, state
FROM measure_updates u
LEFT JOIN {{hospital_history}} h
       ON h.facility_id = u.facility_id
      AND (valid_from IS NULL OR valid_from <= published_at)
      AND (valid_to IS NULL OR published_at < valid_to)
