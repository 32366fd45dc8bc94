WITH inputs (feed, input_rows) AS (
    SELECT 'sap_orders', count(*) FROM sap_orders
    UNION ALL SELECT 'webshop_orders', count(*) FROM webshop_orders
    UNION ALL SELECT 'crm_customers', count(*) FROM crm_customers
    UNION ALL SELECT 'finance_customer_credit_score', count(*) FROM finance_customer_credit_score
    UNION ALL SELECT 'finance_customer_abc_classification', count(*)
        FROM finance_customer_abc_classification
    UNION ALL SELECT 'mdm_products', count(*) FROM mdm_products
    UNION ALL SELECT 'prodman_product_pricing', count(*) FROM prodman_product_pricing
    UNION ALL SELECT 'wms_inventory', count(*) FROM wms_inventory
), fates (bronze_table, fate) AS (
    SELECT _driving_table, _severity FROM @all_findings
    UNION ALL SELECT 'bronze.' || order_source || '_orders', 'silver' FROM @silver_sales_orders
    UNION ALL SELECT _driving_table, 'silver' FROM @customer_events
    UNION ALL SELECT _driving_table, 'silver' FROM @silver_products
    UNION ALL SELECT 'bronze.wms_inventory', 'silver' FROM @silver_inventory
), counted AS (
    SELECT feed, input_rows, count(*) FILTER (fate = 'rejected') AS rejected_rows,
        count(*) FILTER (fate = 'warning') AS warned_rows,
        count(*) FILTER (fate = 'silver') AS silver_rows
    FROM inputs LEFT JOIN fates ON bronze_table = 'bronze.' || feed
    GROUP BY feed, input_rows
)
SELECT feed, input_rows, rejected_rows, warned_rows, input_rows - rejected_rows AS accepted_rows,
    silver_rows, input_rows - rejected_rows - silver_rows AS superseded_rows
FROM counted
