-- slice_orders: appended to fact_rows.sql
SELECT order_id, order_date, customer_region, category FROM fact
WHERE order_date BETWEEN DATE '2024-03-01' AND DATE '2024-10-31'
  AND customer_region IN ('Coastline', 'Highland')
