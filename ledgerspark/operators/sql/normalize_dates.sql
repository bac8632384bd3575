-- Every distinct operation-date text, its parse and the format that parsed it.
WITH tried AS (
    SELECT oper_date,
        CASE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
             THEN try_strptime(trim(oper_date), '%d.%m.%Y')::DATE END AS dot,
        CASE WHEN regexp_full_match(trim(oper_date), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN try_strptime(trim(oper_date), '%d-%m-%Y')::DATE END AS dash,
        CASE WHEN regexp_full_match(trim(oper_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN try_strptime(trim(oper_date), '%Y-%m-%d')::DATE END AS ymd
    FROM posting_feed
)
SELECT oper_date AS oper_date_text, coalesce(dot, dash, ymd) AS parsed_date,
       CASE WHEN dot IS NOT NULL THEN 'dmy_dot' WHEN dash IS NOT NULL THEN 'dmy_dash'
            WHEN ymd IS NOT NULL THEN 'ymd' ELSE 'none' END AS format,
       count(*) AS rows
FROM tried GROUP BY ALL
