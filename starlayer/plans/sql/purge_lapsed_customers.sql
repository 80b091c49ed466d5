WITH lapsed AS (
    SELECT cst_id FROM (
        SELECT cst_id, cst_create_date AS day FROM crm_cust_info UNION ALL SELECT sls_cust_id, sls_order_dt FROM silver_sales
    ) SEMI JOIN crm_cust_info USING (cst_id)
    GROUP BY cst_id HAVING max(day) < DATE '2022-01-01'
), numbers AS (
    SELECT upper(rtrim(cst_key, ' ')) FROM crm_cust_info SEMI JOIN lapsed USING (cst_id)
    EXCEPT SELECT upper(rtrim(cst_key, ' ')) FROM crm_cust_info ANTI JOIN lapsed USING (cst_id) WHERE cst_id IS NOT NULL
), facts AS (
    SELECT sls_cust_id, customer_key, state
    FROM silver_sales CROSS JOIN (VALUES ('before'), ('after')) AS states(state)
    LEFT JOIN dim_products ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(product_number, ' '))
    LEFT JOIN lapsed ON sls_cust_id = cst_id
    LEFT JOIN dim_customers ON if(state = 'after' AND cst_id IS NOT NULL, NULL, sls_cust_id) = customer_id
), personal(layer, table_name, id, number) AS (
    SELECT 'bronze', 'crm_cust_info', cst_id, NULL FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'crm_sales_details', sls_cust_id, NULL FROM crm_sales_details
    UNION ALL SELECT 'silver', 'crm_cust_info', cst_id, NULL FROM silver_customers
    UNION ALL SELECT 'silver', 'crm_sales_details', sls_cust_id, NULL FROM silver_sales
    UNION ALL SELECT unnest(['bronze', 'silver']), 'erp_cust_az12', NULL, cid FROM silver_demographics
    UNION ALL SELECT unnest(['bronze', 'silver']), 'erp_loc_a101', NULL, cid FROM silver_locations
    UNION ALL SELECT 'gold', 'dim_customers', customer_id, NULL FROM dim_customers
), judged AS (
    SELECT layer, table_name, id IS NOT NULL OR number IS NOT NULL AS identified,
        (id IN (FROM lapsed) OR upper(rtrim(number, ' ')) IN (FROM numbers)) IS TRUE AS erased
    FROM personal
), counts AS (
    SELECT layer, table_name, count(*) AS rows_before,
        count(*) FILTER (NOT erased OR table_name = 'crm_sales_details') AS rows_after,
        count(*) FILTER (identified) AS identified_before, count(*) FILTER (identified AND NOT erased) AS identified_after
    FROM judged GROUP BY ALL
    UNION ALL SELECT 'gold', 'fact_sales', count(*) FILTER (state = 'before'), count(*) FILTER (state = 'after'),
        count(customer_key) FILTER (state = 'before'), count(customer_key) FILTER (state = 'after')
    FROM facts
)
SELECT layer, table_name, coalesce(rows_before, 0) AS rows_before, coalesce(rows_after, 0) AS rows_after,
    coalesce(identified_before, 0) AS identified_before, coalesce(identified_after, 0) AS identified_after
FROM (
    FROM unnest(['bronze', 'silver']) AS layers(layer),
        unnest(['crm_cust_info', 'crm_sales_details', 'erp_cust_az12', 'erp_loc_a101']) AS names(table_name)
    UNION ALL SELECT 'gold', unnest(['dim_customers', 'fact_sales'])
) LEFT JOIN counts USING (layer, table_name)
