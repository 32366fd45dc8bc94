WITH ratings AS (
    SELECT *, if(abc_class IN ('A', 'B', 'C'), abc_class, 'other') AS shown
    FROM @class_rows
    WHERE reason IS NULL
), moves AS (
    SELECT quarter_start, customer_id,
        coalesce(arg_min(shown, place) FILTER (updated_at < quarter_start), 'none') AS from_class,
        arg_min(shown, place) AS to_class
    FROM (SELECT make_date(2025, month_no, 1) AS quarter_start FROM range(1, 13, 3) t(month_no))
    JOIN ratings ON updated_at < quarter_start + INTERVAL 3 MONTH
    GROUP BY quarter_start, customer_id
)
SELECT quarter_start, from_class, to_class, count(*) AS customer_count FROM moves GROUP BY ALL
