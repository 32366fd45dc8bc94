-- The clock time, less the zone's offset.
CASE WHEN regexp_full_match(trim($1, ' '),
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
    THEN try_cast(regexp_extract($1, '\d{4}-\d\d-\d\d(.\d\d:\d\d:\d\d(\.\d{1,6})?)?') AS TIMESTAMP)
        - to_minutes(coalesce(
            try_cast(regexp_extract($1, '([+-])\d\d:\d\d *$', 1) || '1' AS INTEGER) * (
                60 * try_cast(regexp_extract($1, '[+-](\d\d):\d\d *$', 1) AS INTEGER)
                + try_cast(regexp_extract($1, '[+-]\d\d:(\d\d) *$', 1) AS INTEGER)), 0))
END
