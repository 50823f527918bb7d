WITH answered AS (
    SELECT a.*, r.master_patient_id,
           CASE WHEN user_id IS NULL THEN 401
                WHEN a.purpose IS NULL OR a.purpose NOT IN ('api_access', 'research', 'analytics') THEN 422
                WHEN c.consent_id IS NULL THEN 403 ELSE 200 END AS status
    FROM access_audit a
    LEFT JOIN resolve_identities r ON '/patients/' || r.patient_key = endpoint
    LEFT JOIN consented_patients c ON c.master_patient_id = r.master_patient_id AND c.purpose = a.purpose
    WHERE prefix(endpoint, '/patients/')
)
SELECT audit_id AS request_id, user_id, if(status = 401, 'anonymous', username) AS username, endpoint, method,
       coalesce(ip_address, 'unknown') AS ip_address, master_patient_id,
       if(status IN (401, 422), NULL, purpose) AS purpose, status AS response_status,
       if(status = 403, 'consent not granted for purpose ' || purpose, NULL) AS refusal_reason
FROM answered
