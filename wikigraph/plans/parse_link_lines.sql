SELECT file_name, line_no, string_split(line, chr(9))[1] AS src,
       nullif(string_split(line, chr(9))[2], '') AS dst
FROM link_lines
