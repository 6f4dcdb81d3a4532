list_filter(
    list_transform(
        regexp_extract_all(coalesce(text, ''),
            'https?://[!-~]+|[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}'
            || '|\+[0-9][0-9 ()-]{7,}[0-9]|[0-9]{4}([ -]?[0-9]{4}){3}|[0-9]{1,3}(\.[0-9]{1,3}){3}'),
        lambda found: {
            'matched_text': found,
            'entity_type': CASE WHEN contains(found, '://') THEN 'url'
                                WHEN contains(found, '@') THEN 'email'
                                WHEN found[1] BETWEEN 'A' AND 'Z' THEN 'iban'
                                WHEN found[1] = '+' THEN 'phone'
                                WHEN contains(found, '.') THEN 'ipv4'
                                ELSE 'card' END}),
    lambda hit: CASE hit.entity_type
        WHEN 'ipv4' THEN list_max(string_split(hit.matched_text, '.')::INT[]) <= 255
        WHEN 'card' THEN list_sum(list_transform(
            regexp_extract_all(hit.matched_text, '[0-9]')::INT[],
            lambda digit, place: if(place % 2 = 1, [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit + 1], digit))) % 10 = 0
        WHEN 'iban' THEN list_reduce(
            list_transform(string_split(hit.matched_text[5:] || hit.matched_text[:4], ''),
                           lambda symbol: ascii(symbol) - if(symbol >= 'A', 55, 48)),
            lambda rest, number: (rest::VARCHAR || number::VARCHAR)::INT % 97) = 1
        ELSE true END)
