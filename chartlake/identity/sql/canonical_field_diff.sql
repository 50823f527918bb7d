SELECT * FROM (
    SELECT patient_key,
           unnest(['first_name', 'last_name', 'full_name', 'birth_date', 'cin', 'phone', 'birth_city', 'address',
                   'gender']) AS field_name,
           unnest([a.first_name, a.last_name, a.full_name, a.birth_date::VARCHAR, a.cin, a.phone, a.birth_city,
                   a.address, a.gender]) AS old_value,
           unnest([b.first_name, b.last_name, b.full_name, b.birth_date::VARCHAR, b.cin, b.phone, b.birth_city,
                   b.address, b.gender]) AS new_value
    FROM canonical_patients a JOIN corrected_patients b USING (patient_key)
) WHERE old_value IS DISTINCT FROM new_value
