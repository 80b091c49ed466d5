SELECT * EXCLUDE (merged, raw) FROM product_histories WHERE merged
