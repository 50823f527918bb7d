SELECT coalesce(category, 'Autre') AS service, diagnosis_code, diagnosis, count(*) AS cases,
       count(*) FILTER (mortality = 1) AS deaths, 100 * deaths / cases AS death_rate
FROM last_year_events WHERE diagnosis_code IS NOT NULL GROUP BY service, diagnosis_code, diagnosis
