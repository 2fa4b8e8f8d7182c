WITH parsed AS (SELECT run_id, iteration, line_no, regexp_split_to_array(line, '[ \t]')[1] AS title,
  CASE WHEN regexp_full_match(coalesce(regexp_split_to_array(line, '[ \t]')[2], ''),
                              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(regexp_split_to_array(line, '[ \t]')[2] AS DOUBLE) END AS rank,
  list_filter(regexp_split_to_array(line, '[ \t]')[3:], lambda x: x <> '') AS outlinks
FROM rank_lines),
state AS (
  SELECT p.run_id, p.title, arg_min(p.rank, p.line_no) AS rank
  FROM parsed p JOIN run_log l ON l.run_id = p.run_id AND l.iterations_done = p.iteration
  WHERE p.title <> '' AND p.rank IS NOT NULL GROUP BY p.run_id, p.title
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY rank DESC, title) AS position, title, rank FROM state
