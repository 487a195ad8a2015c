WITH timed AS (
    SELECT *, try_strptime(time[:20], '%d/%b/%Y:%H:%M:%S')
              - to_minutes(if(time[22] = '-', -1, 1) * (time[23:24]::INT * 60 + time[25:26]::INT)) AS ts
    FROM {{access_log_fields}}
    WHERE regexp_full_match(time, '\d\d/[A-Z][a-z][a-z]/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}')
)
SELECT line_id, ip, nullif(replace(user_name, '"', ''), '-') AS user_name, ts, ts::DATE AS day, request,
       status::INT AS status, if(regexp_full_match(bytes, '\d{1,15}'), try_cast(bytes AS BIGINT), NULL) AS bytes,
       nullif(referer, '-') AS referer, agent
FROM timed
WHERE ts IS NOT NULL
