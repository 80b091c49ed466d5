FROM silver_categories
WHERE regexp_matches(cat, '^ +[^ ]') OR regexp_matches(subcat, '^ +[^ ]') OR regexp_matches(maintenance, '^ +[^ ]')
