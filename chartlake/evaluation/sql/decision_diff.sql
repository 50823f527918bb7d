SELECT o.variant, patient_key, b.founder_key AS base_founder, o.founder_key AS other_founder,
       b.match_method AS base_method, o.match_method AS other_method,
       b.match_score AS base_score, o.match_score AS other_score
FROM variant_decisions b JOIN variant_decisions o USING (patient_key)
WHERE b.variant = 'sequential'
  AND (b.founder_key, b.match_method, b.match_score) <> (o.founder_key, o.match_method, o.match_score)
