-- The report of the bronze load, without its timings.
SELECT step, feed AS table_name,
    CASE WHEN worst_before > 10 THEN 'skipped' WHEN worst > 10 THEN 'failed' ELSE 'loaded' END AS status,
    if(status = 'loaded', good_lines, 0) AS rows_loaded,
    if(status = 'skipped', 0, bad_lines) AS rows_rejected
FROM feed_counts
