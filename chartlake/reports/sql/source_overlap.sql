SELECT sources, source_count, count(*) AS masters, sum(size)::BIGINT AS records
FROM (SELECT string_agg(DISTINCT source_system, ',' ORDER BY source_system) AS sources,
             count(DISTINCT source_system)::INT AS source_count, count(*) AS size
      FROM resolve_identities GROUP BY master_patient_id)
GROUP BY sources, source_count
