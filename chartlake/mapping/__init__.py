"""Schema matching: map source tables to entities and source columns to entity fields."""
