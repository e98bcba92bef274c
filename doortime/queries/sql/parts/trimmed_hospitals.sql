-- Every landing hospital row without padding, and the same row as it was sent.
SELECT nullif(regexp_replace(COLUMNS(*), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''),
       landing_hospitals AS as_sent
FROM landing_hospitals
