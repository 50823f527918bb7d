-- The four patient tables under common column names, values as delivered.
SELECT 'pharmacy' AS source_system, line_no, client_id AS local_id, NULL AS given, nom_complet AS name,
       naissance AS birth, cin, telephone AS phone, ville_naissance AS city, adresse AS address, sexe AS gender,
       NULL AS email
FROM pharmacy_patients
UNION ALL
SELECT 'consultation', line_no, patient_code, prenom, nom, date_naiss, no_cin, phone_number, ville_nai, NULL, genre,
       NULL
FROM consultation_patients
UNION ALL
SELECT 'imaging', line_no, id_personne, NULL, patient_name, dob, cin_number, tel, birth_place, NULL, sex, NULL
FROM imaging_patients
UNION ALL
SELECT 'clinic', id, id::VARCHAR, NULL, name, birth_date, NULL, phone, NULL, address, gender, email
FROM clinic_patients
