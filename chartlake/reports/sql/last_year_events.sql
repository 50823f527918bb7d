-- The GOLD events of the 365 days up to the report day.
SELECT *, admission_date - birth_date AS days, prefix(diagnosis_code, 'O') AS obstetric
FROM gold_events WHERE admission_date BETWEEN DATE '2024-12-31' AND DATE '2025-12-31'
