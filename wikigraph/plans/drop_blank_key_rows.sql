SELECT file_name, line_no, string_split(line, chr(9))[1] AS title
FROM adjacency_lines WHERE string_split(line, chr(9))[1] <> ''
