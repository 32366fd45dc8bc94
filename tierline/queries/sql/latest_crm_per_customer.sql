SELECT customer_id, first_name, last_name, email, phone, address_line1, city, state_province,
    postal_code, country, region, updated_at
FROM @crm_rows
WHERE customer_id IS NOT NULL AND place = 1
