SELECT file_path, count(line_no) > 0 AS file_found, count(*) FILTER (NOT is_blank) AS n_lines,
       sum(CASE WHEN is_blank IS NOT FALSE THEN 0
                WHEN record IS NULL THEN 1
                ELSE 2 - len(list_filter([question, answer], lambda text: regexp_matches(text, '[^\t-\r\x{85}\pZ]')))
           END)::BIGINT AS n_errors,
       CASE WHEN NOT file_found THEN 0 WHEN n_lines = 0 THEN 1 ELSE greatest(0, 1 - n_errors / n_lines) END
           AS integrity_score
FROM ({{parts/training_files}}) LEFT JOIN ({{parts/parsed_lines}}) USING (file_path)
GROUP BY file_path
