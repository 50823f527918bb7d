SELECT list_rank, diagnosis_code, diagnosis, age_group, cases, total
FROM (UNPIVOT (SELECT * FROM ranked_diagnoses WHERE list_rank <= 15)
    ON COLUMNS('^age_') INTO NAME age_group VALUE cases)
