SELECT (SELECT count(*) FROM raw_patient_records) AS raw_records,
       (SELECT count(*) FROM master_patients) AS master_patients,
       (SELECT count(*) FROM resolve_identities) AS identity_links,
       count(*) FILTER (source_system = 'pharmacy') AS purchases,
       count(*) FILTER (source_system = 'consultation') AS consultations,
       count(*) FILTER (source_system = 'imaging') AS exams
FROM care_records_linked
