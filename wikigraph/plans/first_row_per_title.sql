WITH parsed AS (
  SELECT file_name, line_no, string_split(line, chr(9))[1] AS title,
         list_filter(string_split(line, chr(9))[2:], lambda x: x <> '') AS outlinks
  FROM adjacency_lines
)
SELECT title, arg_min(outlinks, (file_name, line_no)) AS outlinks,
       arg_min(file_name, (file_name, line_no)) AS file_name, arg_min(line_no, (file_name, line_no)) AS line_no
FROM parsed WHERE title <> '' GROUP BY title
