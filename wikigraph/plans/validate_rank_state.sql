WITH parsed AS (SELECT run_id, iteration, line_no, regexp_split_to_array(line, '[ \t]')[1] AS title,
  CASE WHEN regexp_full_match(coalesce(regexp_split_to_array(line, '[ \t]')[2], ''),
                              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(regexp_split_to_array(line, '[ \t]')[2] AS DOUBLE) END AS rank,
  list_filter(regexp_split_to_array(line, '[ \t]')[3:], lambda x: x <> '') AS outlinks
FROM rank_lines),
per_iter AS (
  SELECT run_id, iteration, count(*) AS lines,
         count(*) FILTER (WHERE title = '' OR rank IS NULL) AS bad_lines,
         count(*) - count(DISTINCT title) AS repeated_titles
  FROM parsed GROUP BY run_id, iteration
)
SELECT p.run_id, p.iteration, p.lines, p.bad_lines, p.repeated_titles,
       coalesce(p.iteration <= l.iterations_done, false) AS complete
FROM per_iter p LEFT JOIN run_log l USING (run_id)
