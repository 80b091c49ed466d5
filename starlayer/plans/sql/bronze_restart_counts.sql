-- The report of a strict bronze load and its restart, without the error messages.
SELECT run_no, feed AS table_name,
    CASE WHEN run_no = 2 AND greatest(worst, worst_before) <= 5 THEN 'kept'
        WHEN worst_before > allowed THEN 'skipped' WHEN worst > allowed THEN 'failed' ELSE 'loaded' END AS status,
    if(status IN ('kept', 'loaded'), good_lines, 0) AS table_rows
FROM feed_counts, (VALUES (1, 5), (2, 10)) AS runs(run_no, allowed)
