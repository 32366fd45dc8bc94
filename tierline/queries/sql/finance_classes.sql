SELECT customer_id, abc_class FROM @class_rows WHERE reason IS NULL AND place = 1
