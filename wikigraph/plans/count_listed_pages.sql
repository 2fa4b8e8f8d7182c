SELECT count(*) AS n FROM adjacency_lines
