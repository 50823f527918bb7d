SELECT patient_key, arg_min(patient_key, ingest_order) OVER same AS anchor_key, count(*) OVER same AS cluster_size,
       ingest_order = min(ingest_order) OVER same AS is_anchor
FROM matching_keys
WINDOW same AS (PARTITION BY birth_date, cin, name_key, if(has_identity, NULL, patient_key))
