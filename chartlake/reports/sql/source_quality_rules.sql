WITH ids AS (
    SELECT source_system || '_patients' AS table_name, source_system, local_id AS id FROM delivered_patients
    UNION ALL SELECT 'care_records', source_system, record_id FROM care_records
), links AS (
    SELECT 'care_records' AS table_name, source_system, patient_ref AS id FROM care_records
    UNION ALL SELECT 'clinic_' || table_name, 'clinic', patient_id::VARCHAR FROM fk_attribute_lookup
), verdicts AS (
    SELECT table_name, 'id_required' AS rule, coalesce(id, '') = '' AS broken FROM ids
    UNION ALL
    SELECT table_name, 'id_unique', id <> '' AND row_number() OVER (PARTITION BY table_name, source_system, id) > 1
    FROM ids
    UNION ALL
    SELECT source_system || '_patients', 'gender_known', gender = '' FROM clean_identity_fields
    UNION ALL
    SELECT table_name, 'patient_required', coalesce(id, '') = '' FROM links
    UNION ALL
    SELECT table_name, 'patient_exists', id <> '' AND NOT EXISTS (
        SELECT 1 FROM delivered_patients WHERE source_system = l.source_system AND local_id = l.id)
    FROM links l
), checks AS (
    SELECT unnest(tables) AS table_name, rule FROM (VALUES
        ('id_required', ['pharmacy_patients', 'consultation_patients', 'imaging_patients', 'care_records']),
        ('id_unique', ['pharmacy_patients', 'consultation_patients', 'imaging_patients', 'care_records']),
        ('gender_known', ['pharmacy_patients', 'consultation_patients', 'imaging_patients', 'clinic_patients']),
        ('patient_required', ['care_records', 'clinic_visits', 'clinic_diagnoses', 'clinic_observations']),
        ('patient_exists', ['care_records', 'clinic_visits', 'clinic_diagnoses', 'clinic_observations'])) t(rule,
            tables)
)
SELECT table_name, rule, count(v.rule) AS checked_rows, count(*) FILTER (broken) AS violations, violations = 0 AS passed
FROM checks LEFT JOIN verdicts v USING (table_name, rule) GROUP BY table_name, rule
