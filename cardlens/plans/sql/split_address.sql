SELECT id, address,
       CASE WHEN fits THEN words[1] END AS house_number,
       CASE WHEN fits THEN array_to_string(words[2:-2], ' ') END AS street_name,
       CASE WHEN fits THEN words[-1] END AS street_suffix
FROM (
    SELECT id, address, regexp_extract_all(address, '[^ ]+') AS words,
           len(words) >= 3 AND regexp_full_match(words[1], '[0-9]+') AS fits
    FROM user_data
)
