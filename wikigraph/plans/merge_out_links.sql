WITH parsed AS (
  SELECT string_split(line, chr(9))[1] AS src, nullif(string_split(line, chr(9))[2], '') AS dst FROM link_lines
)
SELECT src AS title, coalesce(list_sort(list(dst) FILTER (WHERE dst IS NOT NULL)), []) AS outlinks
FROM parsed WHERE src <> '' GROUP BY src
