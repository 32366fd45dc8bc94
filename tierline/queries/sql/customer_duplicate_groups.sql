WITH RECURSIVE uses AS (
    SELECT customer_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM crm_customers
    WHERE customer_id IS NOT NULL AND contains(email, '@')
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM crm_customers
    WHERE customer_id IS NOT NULL AND length(contact) >= 8
), real_uses AS (
    SELECT * FROM uses QUALIFY count(*) OVER (PARTITION BY contact) <= 10
), reach (customer_id, other) AS (
    SELECT DISTINCT customer_id, customer_id FROM crm_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach
    JOIN real_uses a ON a.customer_id = other
    JOIN real_uses b ON b.contact = a.contact
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
