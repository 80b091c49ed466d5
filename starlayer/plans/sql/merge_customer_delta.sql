SELECT COLUMNS('^cst_'),
    CASE WHEN bool_and(is_delta) OVER rivals THEN 'inserted'
        WHEN is_delta AND count(DISTINCT state) OVER rivals = 2 THEN 'updated' ELSE 'unchanged' END AS action
FROM (SELECT *, row(*COLUMNS('^cst_')) AS state FROM winning_records)
WINDOW rivals AS (PARTITION BY cst_id)
QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, is_delta DESC) = 1
