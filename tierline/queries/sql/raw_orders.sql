SELECT 'sap' AS order_source, * FROM sap_orders
UNION ALL
SELECT 'webshop', * FROM webshop_orders
