-- The fields of every line that loads.
SELECT feed, file_name, fields FROM feed_fields ANTI JOIN rejected_feed_lines USING (file_name, line_no)
