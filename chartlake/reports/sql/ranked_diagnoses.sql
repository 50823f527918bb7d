-- All diagnoses of the last year by age group, the most frequent first.
SELECT (row_number() OVER (ORDER BY count(*) DESC, diagnosis_code, diagnosis NULLS LAST))::INT AS list_rank,
       diagnosis_code, diagnosis,
       count(*) FILTER (days <= 28) AS age_0_28j,
       count(*) FILTER (days BETWEEN 29 AND 59) AS age_29_59j,
       count(*) FILTER (days BETWEEN 60 AND 335) AS age_2_11m,
       count(*) FILTER (days BETWEEN 336 AND 1460) AS age_1_4a,
       count(*) FILTER (days BETWEEN 1461 AND 5110) AS age_5_14a,
       count(*) FILTER (days BETWEEN 5111 AND 8765) AS age_15_24a,
       count(*) FILTER (days BETWEEN 8766 AND 21548) AS age_25_59a,
       count(*) FILTER (days > 21548) AS age_60plus,
       count(*) AS total, count(*) OVER () AS total_groups
FROM last_year_events WHERE diagnosis_code IS NOT NULL GROUP BY diagnosis_code, diagnosis
