SELECT * FROM @crm_rows($1)
UNION ALL BY NAME
SELECT * FROM @score_rows($1)
UNION ALL BY NAME
SELECT * FROM @class_rows($1)
