-- dataset_profile: appended to fact_rows.sql
SELECT CAST(count(*) AS BIGINT) AS rows, min(order_date) AS first_date, max(order_date) AS last_date,
       list_sort(list_distinct(list(customer_region) FILTER (WHERE customer_region IS NOT NULL))) AS regions,
       list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))) AS categories,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       CAST(sum(CAST(round_even(gross_revenue * 100.0, 0) AS BIGINT)) AS BIGINT) / 100.0 AS gross_revenue,
       CASE WHEN CAST(count(*) AS DOUBLE) != 0 THEN 100.0 * CAST(count_if(returned) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS return_rate_pct
FROM fact
