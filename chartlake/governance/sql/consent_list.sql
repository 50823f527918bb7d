SELECT purpose_filter,
       (row_number() OVER (PARTITION BY purpose_filter ORDER BY master_patient_id, recorded_at DESC,
           consent_id DESC))::INT
           AS list_rank,
       c.*
FROM (SELECT unnest(['all', 'api_access', 'research', 'analytics']) AS purpose_filter)
JOIN gold_consent c ON purpose_filter IN ('all', purpose)
WHERE master_patient_id IS NOT NULL
QUALIFY list_rank <= 200
