-- Good and rejected lines of every feed, and the most rejected lines in one of its files or of earlier feeds'.
SELECT step, feed, coalesce(sum(good), 0)::BIGINT AS good_lines, coalesce(sum(bad), 0)::BIGINT AS bad_lines,
    coalesce(max(bad), 0) AS worst,
    coalesce(max(max(bad)) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS worst_before
FROM feed_columns LEFT JOIN file_counts USING (feed)
GROUP BY step, feed
