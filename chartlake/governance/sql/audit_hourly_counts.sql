SELECT to_timestamp(floor(epoch(accessed_at) / 3600) * 3600) AS window_start,
       regexp_extract(endpoint, '^[^/]*/?[^/]*') AS route, purpose, count(*) AS requests,
       count(*) FILTER (response_status IN (401, 403)) AS refused, count(refusal_reason) AS with_reason,
       count(*) FILTER (user_id IS NULL) AS anonymous
FROM access_audit WHERE accessed_at IS NOT NULL GROUP BY ALL
