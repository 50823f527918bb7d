SELECT left_key, right_key, match_method, match_score FROM variant_matches WHERE variant = 'sequential'
