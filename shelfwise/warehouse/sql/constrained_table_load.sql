SELECT user_id, handle, if(age BETWEEN 0 AND 120, age, NULL) AS age,
       coalesce(nullif(nullif(country, ''), 'n/a'), 'unknown') AS country,
       if(regexp_full_match(joined, '\d{4}-\d\d-\d\d') AND joined >= '0001', try_cast(joined AS DATE), NULL) AS joined,
       if(regexp_full_match(credit, ' *-?\d{1,8}(\.\d\d?)? *'), credit, '0')::DECIMAL(10, 2) AS credit
FROM readers
WHERE handle <> '' AND (full_name IS NOT NULL)::INT + (email IS NOT NULL)::INT + (readers.age IS NOT NULL)::INT >= 2
