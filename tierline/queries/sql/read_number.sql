CASE WHEN trim($1, ' ') IN ('NaN', 'Infinity', '-Infinity')
        OR regexp_full_match(trim($1, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN try_cast(trim($1, ' ') AS DOUBLE) END
