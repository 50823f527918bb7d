SELECT audit_id, substr(endpoint, 11) AS patient_key, a.purpose, consent_id, coalesce(granted, false) AS allowed,
       CASE WHEN response_status = 200 AND NOT allowed THEN 'served_without_consent'
            WHEN response_status = 403 AND refusal_reason IS NOT NULL AND allowed THEN 'refused_despite_consent'
            ELSE 'ok' END AS finding
FROM access_audit a
LEFT JOIN consent_log c ON c.patient_key = substr(endpoint, 11) AND c.purpose = a.purpose AND recorded_at <= accessed_at
WHERE prefix(endpoint, '/patients/') AND a.purpose IN ('api_access', 'research', 'analytics')
  AND accessed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY audit_id ORDER BY recorded_at DESC, consent_id DESC) = 1
