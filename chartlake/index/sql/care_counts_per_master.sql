SELECT master_patient_id,
       count(*) FILTER (source_system = 'pharmacy') AS purchases,
       count(*) FILTER (source_system = 'consultation') AS consultations,
       count(*) FILTER (source_system = 'imaging') AS exams
FROM master_patients LEFT JOIN care_records_linked USING (master_patient_id)
GROUP BY master_patient_id
