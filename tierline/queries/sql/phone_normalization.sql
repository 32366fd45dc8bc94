WITH numbers AS (
    SELECT *,
        regexp_replace(regexp_replace(phone, '[A-Za-z].*', '', 's'), '[^0-9]', '', 'g') AS digits,
        CASE WHEN ltrim(phone, ' ') LIKE '+%' THEN digits
            WHEN digits LIKE '00%' THEN substr(digits, 3)
            WHEN digits LIKE '0%' THEN calling_code || substr(digits, 2)
            ELSE calling_code || digits
        END AS complete
    FROM crm_customers
    LEFT JOIN calling_codes USING (country)
)
SELECT customer_id, country, phone,
    CASE WHEN length(complete) BETWEEN 8 AND 15 AND complete NOT LIKE '0%' THEN '+' || complete END
        AS phone_international
FROM numbers
