SELECT * EXCLUDE (variant, founder_key) FROM variant_decisions WHERE variant = 'sequential'
