-- SILVER patients with their age and age band on the report day.
SELECT *, (DATE '2025-12-31' - birth_date) / 365.25::DOUBLE AS age,
       CASE WHEN age BETWEEN 0 AND 0.0767 THEN '0-28 j' WHEN age BETWEEN 0.0795 AND 0.1616 THEN '29-59 j'
            WHEN age BETWEEN 0.1667 AND 0.9167 THEN '2-11 m' WHEN age BETWEEN 1 AND 4 THEN '1-4 ans'
            WHEN age BETWEEN 5 AND 14 THEN '5-14 ans' WHEN age BETWEEN 15 AND 24 THEN '15-24 ans'
            WHEN age BETWEEN 25 AND 59 THEN '25-59 ans' WHEN age BETWEEN 60 AND 120 THEN '60 ans et plus'
            ELSE 'unknown' END AS age_tranche
FROM silver_patient
