WITH f AS (SELECT file_name, line_no, line, string_split(line, chr(9)) AS parts FROM adjacency_lines),
firsts AS (SELECT parts[1] AS title, min((file_name, line_no)) AS first FROM f WHERE parts[1] <> '' GROUP BY parts[1])
SELECT file_name, line_no, reason FROM (
  SELECT f.file_name, f.line_no, CASE
    WHEN f.line = '' THEN 'blank'
    WHEN f.parts[1] = '' THEN 'empty_title'
    WHEN (f.file_name, f.line_no) > firsts.first THEN 'repeated_title'
    WHEN len(f.parts) > 2 AND len(list_filter(f.parts[2:], lambda x: x = '')) > 0 THEN 'empty_field'
  END AS reason
  FROM f LEFT JOIN firsts ON firsts.title = f.parts[1]) WHERE reason IS NOT NULL
