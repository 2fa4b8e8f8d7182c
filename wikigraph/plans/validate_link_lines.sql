WITH f AS (SELECT file_name, line_no, line, string_split(line, chr(9)) AS parts FROM link_lines)
SELECT file_name, line_no, reason FROM (
  SELECT file_name, line_no, CASE
    WHEN line = '' THEN 'blank'
    WHEN parts[1] = '' THEN 'empty_source'
    WHEN len(parts) >= 3 THEN 'extra_fields'
    WHEN len(parts) = 2 AND parts[2] = '' THEN 'empty_target'
    WHEN regexp_matches(line, '[\x{00}-\x{08}\x{0a}-\x{1f}]') THEN 'control_char'
    WHEN len(list_filter(parts, lambda x: prefix(x, ' ') OR suffix(x, ' '))) > 0 THEN 'padded'
  END AS reason FROM f) WHERE reason IS NOT NULL
