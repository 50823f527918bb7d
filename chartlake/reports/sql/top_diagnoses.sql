SELECT list_rank, diagnosis_code, diagnosis, total FROM ranked_diagnoses WHERE list_rank <= 5
