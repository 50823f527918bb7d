SELECT _source_system AS source_system, gender, age_tranche, count(*) AS patient_rows, avg(age) AS mean_age
FROM aged_patients GROUP BY ALL
