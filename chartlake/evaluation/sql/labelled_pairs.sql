-- For each variant, every pair of labelled records with the same master or the same person.
WITH labelled AS (SELECT * FROM variant_decisions JOIN identity_labels USING (patient_key)),
pairs AS (
    SELECT a, b FROM labelled a JOIN labelled b ON a.variant = b.variant AND a.master_patient_id = b.master_patient_id
    UNION
    SELECT a, b FROM labelled a JOIN labelled b ON a.variant = b.variant AND a.ground_truth_id = b.ground_truth_id
)
SELECT a.variant, [a.match_method, b.match_method, a.source_system, b.source_system] AS segments,
       a.master_patient_id = b.master_patient_id AS predicted, a.ground_truth_id = b.ground_truth_id AS actual
FROM pairs WHERE a.patient_key < b.patient_key
