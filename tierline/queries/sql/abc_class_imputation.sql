SELECT customer_id, abc_class AS known_class,
    CASE WHEN abc_class IS NULL THEN 'unlabeled'
        WHEN customer_id LIKE '%0' OR customer_id LIKE '%5' THEN 'test'
        ELSE 'train'
    END AS data_role
FROM (SELECT DISTINCT customer_id FROM @silver_sales_orders WHERE customer_id IS NOT NULL)
LEFT JOIN (SELECT * FROM @finance_classes WHERE abc_class IN ('A', 'B', 'C')) USING (customer_id)
