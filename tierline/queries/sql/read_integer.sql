CASE WHEN regexp_full_match(trim($1, ' '), '[+-]?[0-9]+')
    THEN try_cast(trim($1, ' ') AS INTEGER) END
