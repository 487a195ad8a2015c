SELECT file_name, strlen(content) AS n_bytes, len(string_split(content, chr(10))) - 1 AS n_lines,
       sha256(content) AS sha256
FROM (SELECT file_name, string_agg(line || chr(10), '' ORDER BY line_no) AS content FROM run_logs GROUP BY file_name)
