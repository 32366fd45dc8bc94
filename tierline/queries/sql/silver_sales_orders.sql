SELECT * EXCLUDE (place) FROM @accepted_orders($1) WHERE place = 1
