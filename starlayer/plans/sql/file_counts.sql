-- Good and rejected lines of every file of the known feeds.
SELECT file_name, feed, coalesce(good, 0) AS good, coalesce(bad, 0) AS bad
FROM (SELECT DISTINCT file_name, feed FROM feed_lines SEMI JOIN feed_columns USING (feed))
LEFT JOIN (SELECT file_name, count(*) AS good FROM accepted_fields GROUP BY ALL) USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS bad FROM rejected_feed_lines GROUP BY ALL) USING (file_name)
