SELECT key_value::BIGINT AS customer_key, duplicate_count FROM check_dimension_keys WHERE key_column = 'customer_key'
