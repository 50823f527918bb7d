SELECT (row_number() OVER (ORDER BY accessed_at DESC NULLS LAST, audit_id DESC))::INT AS list_rank, *
FROM access_audit
QUALIFY list_rank <= 200
