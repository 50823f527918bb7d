SELECT *, CASE WHEN patient_key NOT IN (SELECT patient_key FROM canonical_patients) THEN 'unknown_patient'
               WHEN purpose NOT IN ('api_access', 'research', 'analytics') THEN 'unknown_purpose' END AS reason
FROM consent_log WHERE patient_key NOT IN (SELECT patient_key FROM canonical_patients)
                    OR purpose NOT IN ('api_access', 'research', 'analytics')
