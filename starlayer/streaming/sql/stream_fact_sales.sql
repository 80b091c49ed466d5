FROM fact_sales
