WITH matches AS (
    SELECT * EXCLUDE (founder_key, record_count),
           master_patient_id IN (SELECT master_patient_id FROM consented_patients WHERE purpose = 'research') AS visible
    FROM master_patients WHERE contains(lower(full_name || ' ' || cin || ' ' || master_patient_id), 'r')
)
SELECT row_number() OVER (ORDER BY lower(full_name), master_patient_id) AS list_rank, * EXCLUDE (visible),
       count(*) OVER () AS total, (SELECT count(*) FROM matches WHERE NOT visible) AS hidden
FROM matches WHERE visible
QUALIFY list_rank BETWEEN 26 AND 50
