WITH links AS (
    SELECT master_patient_id,
           list(struct_pack(source_system, source_patient_id, match_method, match_score)
                ORDER BY source_system, source_patient_id) AS identity_links,
           list(explanation ORDER BY source_system, source_patient_id) AS explanations
    FROM resolve_identities GROUP BY master_patient_id
)
SELECT master_patient_id, first_name, last_name, full_name, birth_date, gender, identity_links, explanations,
       purchases, consultations, exams
FROM master_patients JOIN links USING (master_patient_id) JOIN care_counts_per_master USING (master_patient_id)
