WITH sides AS (
    SELECT *, upper(rtrim(product_number, ' ')) AS number,
        (product_id, product_name, category_id, product_cost, product_line, product_start_date) AS content
    FROM product_dimensions WHERE product_number IS NOT NULL
    QUALIFY product_key = min(product_key) OVER (PARTITION BY merged, number)
)
SELECT number AS product_number,
    CASE WHEN a.product_key IS NULL THEN 'added' WHEN b.product_key IS NULL THEN 'removed'
        WHEN a.content IS DISTINCT FROM b.content THEN 'changed'
        WHEN a.product_key <> b.product_key THEN 'renumbered' END AS change,
    a.product_key AS old_key, b.product_key AS new_key, a.product_cost AS old_cost, b.product_cost AS new_cost
FROM (FROM sides WHERE NOT merged) AS a FULL JOIN (FROM sides WHERE merged) AS b USING (number)
WHERE change IS NOT NULL
