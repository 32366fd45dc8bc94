WITH before AS @silver_sales_orders, after AS (
    WITH sap_orders AS (SELECT * REPLACE (replace(amount, ',', '.') AS amount) FROM sap_orders),
    webshop_orders AS (SELECT * REPLACE (replace(amount, ',', '.') AS amount) FROM webshop_orders)
    SELECT * FROM @silver_sales_orders
)
SELECT after.*,
    CASE WHEN before.order_id IS NULL THEN 'inserted'
        WHEN after IS DISTINCT FROM before THEN 'updated'
        ELSE 'unchanged'
    END AS effect
FROM after
LEFT JOIN before ON before.order_source = after.order_source AND before.order_id = after.order_id
