SELECT * FROM ranked_diagnoses WHERE list_rank BETWEEN 21 AND 40
