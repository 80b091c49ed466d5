SELECT file_name, feed, if(bad > 10, 'refused', 'loaded') AS status, if(bad > 10, 0, good) AS rows_loaded,
    bad AS rows_rejected
FROM file_counts
