SELECT run_id, iteration, line_no, regexp_split_to_array(line, '[ \t]')[1] AS title,
  CASE WHEN regexp_full_match(coalesce(regexp_split_to_array(line, '[ \t]')[2], ''),
                              '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(regexp_split_to_array(line, '[ \t]')[2] AS DOUBLE) END AS rank,
  list_filter(regexp_split_to_array(line, '[ \t]')[3:], lambda x: x <> '') AS outlinks
FROM rank_lines
