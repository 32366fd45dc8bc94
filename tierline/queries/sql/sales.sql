SELECT *, date_trunc('month', order_date)::DATE AS order_month
FROM @silver_sales_orders($1)
WHERE status = 'completed' AND isfinite(amount)
