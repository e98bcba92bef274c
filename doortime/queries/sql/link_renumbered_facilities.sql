WITH RECURSIVE contacts AS (
    SELECT facility_id, regexp_replace(telephone_number, '[^0-9]', '', 'g') AS digits, zip_code,
           translate(address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS street
    FROM warehouse_hospitals
), links AS (
    SELECT a.facility_id AS here, b.facility_id AS there
    FROM contacts a JOIN contacts b USING (digits) WHERE length(digits) = 10
    UNION
    SELECT a.facility_id, b.facility_id FROM contacts a JOIN contacts b USING (zip_code, street)
), reachable AS (
    SELECT facility_id, facility_id AS other FROM contacts
    UNION
    SELECT facility_id, there FROM reachable JOIN links ON here = other
)
SELECT facility_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY facility_id
