WITH parsed AS (
  SELECT file_name, line_no, string_split(line, chr(9))[1] AS title,
         list_filter(string_split(line, chr(9))[2:], lambda x: x <> '') AS outlinks
  FROM adjacency_lines
)
SELECT title, 1.0::DOUBLE / (SELECT count(*) FROM adjacency_lines) AS rank,
       arg_min(outlinks, (file_name, line_no)) AS outlinks
FROM parsed WHERE title <> '' GROUP BY title
