list_distinct(list_transform(regexp_extract_all(coalesce(text, ''), '[\pL\pN]+'), lambda term: lower(term)))
