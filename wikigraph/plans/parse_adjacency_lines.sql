SELECT file_name, line_no, string_split(line, chr(9))[1] AS title,
       list_filter(string_split(line, chr(9))[2:], lambda x: x <> '') AS outlinks
FROM adjacency_lines
