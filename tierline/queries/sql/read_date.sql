try_cast(regexp_extract(trim($1, ' '), '^([0-9]{4}-[0-9]{2}-[0-9]{2})($|T| )', 1) AS DATE)
