-- The true counts that the sketches estimate.
SELECT source_system, coalesce(period, 'all') AS month, count(*) AS row_count, count(DISTINCT patient_ref) AS patients
FROM (SELECT *, left(record_date, 7) AS period FROM care_records)
WHERE patient_ref <> '' AND regexp_matches(record_date, '^\d{4}-\d\d-\d\d') AND record_date > '0001'
  AND try_cast(left(record_date, 10) AS DATE) IS NOT NULL
GROUP BY source_system, ROLLUP (period)
