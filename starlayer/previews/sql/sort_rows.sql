SELECT cid, cntry FROM silver_locations
ORDER BY upper(rtrim(cntry, ' ')) NULLS FIRST, upper(rtrim(cid, ' ')) NULLS FIRST
