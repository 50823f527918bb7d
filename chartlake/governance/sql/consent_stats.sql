SELECT line AS purpose, count(consent_id) AS total_consents, count(*) FILTER (granted) AS granted_count,
       count(DISTINCT master_patient_id) AS patients,
       ((2000 * granted_count + total_consents) // nullif(2 * total_consents, 0)) / 10 AS consent_rate
FROM (SELECT unnest(['all', 'api_access', 'research', 'analytics']) AS line)
LEFT JOIN gold_consent c ON line IN ('all', c.purpose) GROUP BY line
