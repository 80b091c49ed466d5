WITH contents AS (
    SELECT DISTINCT sls_ord_num AS basket, upper(rtrim(sls_prd_key, ' ')) AS item
    FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), ones AS (
    SELECT basket, item, baskets, greatest(3, (baskets + 1999) // 2000) AS needed,
        count(*) OVER (PARTITION BY item) AS n, n / baskets AS expected
    FROM contents, (SELECT count(DISTINCT basket) AS baskets FROM contents) QUALIFY n >= needed
), twos AS (
    SELECT basket, [a.item, b.item] AS items, a.expected * b.expected AS expected, b.baskets,
        count(*) OVER (PARTITION BY a.item, b.item) AS basket_count
    FROM ones AS a JOIN ones AS b USING (basket) WHERE a.item < b.item QUALIFY basket_count >= b.needed
), threes AS (
    SELECT basket, a.items || [b.item] AS items, a.expected * b.expected AS expected, b.baskets,
        count(*) OVER (PARTITION BY a.items, b.item) AS found
    FROM twos AS a JOIN ones AS b USING (basket) WHERE a.items[2] < b.item QUALIFY found >= b.needed
), fours AS (
    SELECT basket, a.items || [b.item] AS items, a.expected * b.expected AS expected, b.baskets,
        count(*) OVER (PARTITION BY a.items, b.item) AS found_again
    FROM threes AS a JOIN ones AS b USING (basket) WHERE a.items[3] < b.item QUALIFY found_again >= b.needed
)
SELECT DISTINCT items[1] AS product_1, items[2] AS product_2, items[3] AS product_3, items[4] AS product_4,
    basket_count, basket_count / baskets / expected AS lift
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
