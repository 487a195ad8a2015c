WITH fields AS (
    SELECT *, user_name NOT IN ('', '"-"') AS named FROM {{access_log_fields}}
)
SELECT if(named, ip, NULL) AS ip, if(named, user_name, NULL) AS user_name, if(named, request, NULL) AS request,
       count(*) AS requests,
       sum(if(regexp_full_match(bytes, '\d{1,15}'), try_cast(bytes AS BIGINT), 0))::BIGINT AS total_bytes
FROM fields
GROUP BY 1, 2, 3
