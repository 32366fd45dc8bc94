SELECT customer_id, revenue, revenue_rank,
    CASE WHEN 5 * revenue_rank <= n THEN 'A' WHEN 2 * revenue_rank <= n THEN 'B' ELSE 'C' END
        AS revenue_class,
    abc_class AS finance_class
FROM (
    SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id) AS revenue_rank,
        count(*) OVER () AS n
    FROM (SELECT customer_id, round(sum(amount), 2) AS revenue FROM @sales GROUP BY customer_id)
    WHERE customer_id IS NOT NULL
)
LEFT JOIN @finance_classes USING (customer_id)
