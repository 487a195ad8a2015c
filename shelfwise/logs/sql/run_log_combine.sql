WITH stamped AS (
    SELECT *, string_split(replace(file_name, '.log', ''), '-')[-1] AS stamp,
           [regexp_replace(field, '[^0-9.A-z-]', '', 'g') FOR field IN string_split(line, ',')] AS fields
    FROM run_logs
    WHERE NOT contains(file_name, 'combined') AND regexp_full_match(stamp, '\d+(\.\d+)?')
), cut AS (
    SELECT *, [regexp_replace(piece, '\D', '', 'g') FOR piece IN string_split(fields[1], '-')] AS numbers,
           split_part(stamp, '.', 1)::HUGEINT AS run_time
    FROM stamped
)
SELECT file_name, line_no, fields[1] AS configuration, fields[2] AS operation, stamp,
       numbers[4]::INT AS cores, numbers[5]::INT AS memory, fields[3]::DOUBLE AS seconds,
       (SELECT 'combined-' || min(run_time) || '-' || max(run_time) || '.csv' FROM cut) AS output_name
FROM cut
WHERE regexp_full_match(fields[3], '\d+(\.\d+)?')
  AND length(numbers[4]) BETWEEN 1 AND 9 AND length(numbers[5]) BETWEEN 1 AND 9
