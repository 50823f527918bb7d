SELECT source_system, line_no, birth_date, cin, phone, gender FROM standardized_patients
