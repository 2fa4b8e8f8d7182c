WITH parsed AS (
  SELECT file_name, line_no, string_split(line, chr(9))[1] AS title,
         list_filter(string_split(line, chr(9))[2:], lambda x: x <> '') AS outlinks
  FROM adjacency_lines
),
n AS (SELECT count(*)::DOUBLE AS n FROM adjacency_lines),
state0 AS (
  SELECT title, 1.0::DOUBLE / any_value(n.n) AS rank, arg_min(outlinks, (file_name, line_no)) AS outlinks
  FROM parsed, n WHERE title <> '' GROUP BY title
),
wedges AS (SELECT title AS src, unnest(outlinks) AS dst, len(outlinks) AS out_degree FROM state0),
verts AS (SELECT title FROM state0 UNION SELECT dst FROM wedges),
r0 AS MATERIALIZED (SELECT title, rank FROM state0),
r1 AS MATERIALIZED (
  SELECT v.title, 0.85::DOUBLE * coalesce(s.inbound, 0.0) + (1.0::DOUBLE - 0.85::DOUBLE) / n.n AS rank
  FROM verts v CROSS JOIN n
  LEFT JOIN (SELECT w.dst AS title, CAST(sum(CAST(r.rank / w.out_degree AS DECIMAL(38,30))) AS DOUBLE) AS inbound
             FROM wedges w JOIN r0 r ON r.title = w.src GROUP BY w.dst) s USING (title)
),
r2 AS MATERIALIZED (
  SELECT v.title, 0.85::DOUBLE * coalesce(s.inbound, 0.0) + (1.0::DOUBLE - 0.85::DOUBLE) / n.n AS rank
  FROM verts v CROSS JOIN n
  LEFT JOIN (SELECT w.dst AS title, CAST(sum(CAST(r.rank / w.out_degree AS DECIMAL(38,30))) AS DOUBLE) AS inbound
             FROM wedges w JOIN r1 r ON r.title = w.src GROUP BY w.dst) s USING (title)
),
r3 AS MATERIALIZED (
  SELECT v.title, 0.85::DOUBLE * coalesce(s.inbound, 0.0) + (1.0::DOUBLE - 0.85::DOUBLE) / n.n AS rank
  FROM verts v CROSS JOIN n
  LEFT JOIN (SELECT w.dst AS title, CAST(sum(CAST(r.rank / w.out_degree AS DECIMAL(38,30))) AS DOUBLE) AS inbound
             FROM wedges w JOIN r2 r ON r.title = w.src GROUP BY w.dst) s USING (title)
),
r4 AS MATERIALIZED (
  SELECT v.title, 0.85::DOUBLE * coalesce(s.inbound, 0.0) + (1.0::DOUBLE - 0.85::DOUBLE) / n.n AS rank
  FROM verts v CROSS JOIN n
  LEFT JOIN (SELECT w.dst AS title, CAST(sum(CAST(r.rank / w.out_degree AS DECIMAL(38,30))) AS DOUBLE) AS inbound
             FROM wedges w JOIN r3 r ON r.title = w.src GROUP BY w.dst) s USING (title)
),
r5 AS MATERIALIZED (
  SELECT v.title, 0.85::DOUBLE * coalesce(s.inbound, 0.0) + (1.0::DOUBLE - 0.85::DOUBLE) / n.n AS rank
  FROM verts v CROSS JOIN n
  LEFT JOIN (SELECT w.dst AS title, CAST(sum(CAST(r.rank / w.out_degree AS DECIMAL(38,30))) AS DOUBLE) AS inbound
             FROM wedges w JOIN r4 r ON r.title = w.src GROUP BY w.dst) s USING (title)
),
r6 AS MATERIALIZED (
  SELECT v.title, 0.85::DOUBLE * coalesce(s.inbound, 0.0) + (1.0::DOUBLE - 0.85::DOUBLE) / n.n AS rank
  FROM verts v CROSS JOIN n
  LEFT JOIN (SELECT w.dst AS title, CAST(sum(CAST(r.rank / w.out_degree AS DECIMAL(38,30))) AS DOUBLE) AS inbound
             FROM wedges w JOIN r5 r ON r.title = w.src GROUP BY w.dst) s USING (title)
),
r7 AS MATERIALIZED (
  SELECT v.title, 0.85::DOUBLE * coalesce(s.inbound, 0.0) + (1.0::DOUBLE - 0.85::DOUBLE) / n.n AS rank
  FROM verts v CROSS JOIN n
  LEFT JOIN (SELECT w.dst AS title, CAST(sum(CAST(r.rank / w.out_degree AS DECIMAL(38,30))) AS DOUBLE) AS inbound
             FROM wedges w JOIN r6 r ON r.title = w.src GROUP BY w.dst) s USING (title)
),
r8 AS MATERIALIZED (
  SELECT v.title, 0.85::DOUBLE * coalesce(s.inbound, 0.0) + (1.0::DOUBLE - 0.85::DOUBLE) / n.n AS rank
  FROM verts v CROSS JOIN n
  LEFT JOIN (SELECT w.dst AS title, CAST(sum(CAST(r.rank / w.out_degree AS DECIMAL(38,30))) AS DOUBLE) AS inbound
             FROM wedges w JOIN r7 r ON r.title = w.src GROUP BY w.dst) s USING (title)
)
SELECT row_number() OVER (ORDER BY rank DESC, title) AS position, title, rank FROM r8
