SELECT source_name, table_name, position, column_name, field_name,
       list_position(names, lower(column_name)) AS synonym_rank
FROM lake_type_map JOIN (VALUES
    ('birth_date', ['birth_date', 'dob', 'birthday', 'bdate', 'naissance', 'date_naiss']),
    ('gender', ['gender', 'sex', 'sexe', 'genre']),
    ('name', ['name', 'full_name', 'nom_complet', 'patient_name', 'nom', 'prenom']),
    ('cin', ['cin', 'no_cin', 'cin_number', 'numero_cin', 'number_cin']),
    ('birth_city', ['birth_city', 'ville_naissance', 'ville_nai', 'birth_place', 'ville_naiss']),
    ('email', ['email', 'mail']),
    ('diagnosis', ['disease', 'pathology', 'diagnostic']),
    ('admission_date', ['start_date', 'visit_date', 'purchase_date', 'consultation_date', 'exam_date']),
    ('discharge_date', ['end_date', 'leave_date']),
    ('source_patient_id', ['patient_id', 'id_patient', 'id', 'client_id', 'patient_code', 'id_personne']),
    ('encounter_id', ['id', 'visit_id', 'consultation_id', 'purchase_id', 'exam_id'])
) t(field_name, names) ON list_contains(names, lower(column_name))
