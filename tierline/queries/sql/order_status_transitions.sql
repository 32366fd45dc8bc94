WITH reports AS (
    SELECT order_source, order_id, _source_file_modified_at AS sent_at, status
    FROM @accepted_orders
    QUALIFY place = min(place) OVER (PARTITION BY order_source, order_id, _source_file_modified_at)
), stages AS (
    SELECT * FROM reports
    WINDOW w AS (PARTITION BY order_source, order_id ORDER BY sent_at)
    QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
), steps AS (
    SELECT *, lag(status) OVER w AS from_status,
        (epoch_us(sent_at) - epoch_us(lag(sent_at) OVER w)) / 3.6e9 AS duration
    FROM stages
    WINDOW w AS (PARTITION BY order_source, order_id ORDER BY sent_at)
)
SELECT order_source, from_status, status AS to_status, count(*) AS transition_count,
    count(DISTINCT order_id) AS order_count, avg(duration) AS mean_hours, max(duration) AS max_hours
FROM steps
WHERE duration IS NOT NULL
GROUP BY ALL
