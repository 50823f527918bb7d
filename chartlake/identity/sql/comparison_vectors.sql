SELECT left_key, right_key, same_name, same_birth, same_cin, same_city, same_phone, name_similarity,
       points / 1000 AS score
FROM compared_pairs
WHERE same_cin OR same_phone OR (same_birth AND same_prefix AND name_prefix <> '')
