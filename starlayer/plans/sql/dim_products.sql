SELECT * EXCLUDE (merged) FROM product_dimensions WHERE NOT merged
