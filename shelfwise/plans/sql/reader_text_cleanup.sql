WITH cut AS (
    SELECT *, nullif(regexp_extract_all(full_name, '[^ \t]+'), []) AS parts,
           coalesce(regexp_full_match(email, '[^@ ]+@[^@ ]+'), false) AS email_ok,
           split_part(email, '@', 1) AS mailbox,
           -- levenshtein compares bytes here, so every character is first mapped to a single byte.
           array_to_string(list_distinct(string_split(handle || mailbox, '')), '') AS alphabet,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
    FROM readers
)
SELECT user_id,
       array_to_string([upper(part[1]) || lower(part[2:]) FOR part IN parts], ' ') AS clean_name,
       array_to_string([upper(part[1]) FOR part IN parts], '') AS initials,
       email_ok,
       if(email_ok, lower(split_part(email, '@', 2)), NULL) AS domain,
       if(email_ok, levenshtein(translate(handle, alphabet, bytes), translate(mailbox, alphabet, bytes)), NULL)::INT
           AS handle_distance,
       rpad(handle, 10, '*') AS handle_code
FROM cut
