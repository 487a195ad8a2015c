SELECT line_id, unnest(regexp_extract(
    line,
    '^([\d.]+) (\S+) (\S+) \[([\w:/]+\s[+-]\d{4})\] "(.+?)" (\d{3}) ([\d-]+) "([^"]+)" "([^"]+)".*$',
    ['ip', 'ident', 'user_name', 'time', 'request', 'status', 'bytes', 'referer', 'agent']))
FROM access_log
