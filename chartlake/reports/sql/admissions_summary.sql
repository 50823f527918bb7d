SELECT sex_filter, count(patient_uuid) AS total_admissions,
       ((20000 * count(*) FILTER (mortality = 1 AND days <= 365) + total_admissions)
           // nullif(2 * total_admissions, 0)) / 100 AS infant_mortality,
       ((20000 * count(*) FILTER (mortality = 1 AND gender = 'female' AND obstetric) + total_admissions)
           // nullif(2 * total_admissions, 0)) / 100 AS maternal_mortality
FROM (SELECT unnest(['all', 'male', 'female']) AS sex_filter)
LEFT JOIN last_year_events ON sex_filter = 'all' OR sex_filter = gender GROUP BY sex_filter
