SELECT * FROM @customers_after_two_runs('2025-07-01')
