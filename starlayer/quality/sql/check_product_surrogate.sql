SELECT key_value::BIGINT AS product_key, duplicate_count FROM check_dimension_keys WHERE key_column = 'product_key'
