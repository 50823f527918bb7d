SELECT lab_test, count(*) AS tests, count(*) FILTER (lab_positive = 1) AS positives,
       count(*) FILTER (lab_positive = 1 AND treated = 1) AS treated_positives,
       ((2000 * positives + tests) // (2 * tests)) / 10 AS positivity_rate,
       ((2000 * treated_positives + positives) // nullif(2 * positives, 0)) / 10 AS treatment_rate
FROM clinic_observations WHERE lab_test <> '' GROUP BY lab_test
