SELECT * FROM @products_after_two_runs('2025-07-01')
