SELECT *, length(value)::INT AS value_length FROM raw_texts WHERE length(value) > 50
