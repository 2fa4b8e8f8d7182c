WITH records AS (
  SELECT record_id, any_value(xml) AS xml, any_value(dump_name) AS dump_name, any_value(fetched_at) AS fetched_at
  FROM dump_records WHERE xml IS NOT NULL GROUP BY record_id
),
cands AS (
  SELECT record_id, dump_name, fetched_at,
    replace(CASE WHEN instr(xml, '<title>') > 0
          AND instr(substr(xml, instr(xml, '<title>') + 7), '</title>') > 0
         THEN substr(xml, instr(xml, '<title>') + 7,
                     instr(substr(xml, instr(xml, '<title>') + 7), '</title>') - 1)
         ELSE '' END, ' ', '_') AS title,
    TRY_CAST(CASE WHEN instr(xml, '<revision>') > 0 THEN
      regexp_extract(CASE WHEN instr(substr(xml, instr(xml, '<revision>')), '</revision>') > 0
                          THEN substr(substr(xml, instr(xml, '<revision>')), 1,
                                      instr(substr(xml, instr(xml, '<revision>')), '</revision>') - 1)
                          ELSE substr(xml, instr(xml, '<revision>')) END,
                     '<timestamp>(.*?)</timestamp>', 1) END AS TIMESTAMPTZ) AS rev_timestamp
  FROM records
),
winners AS (
  SELECT title, arg_max(record_id, (rev_timestamp IS NOT NULL, rev_timestamp, fetched_at, record_id)) AS record_id,
         arg_max(dump_name, (rev_timestamp IS NOT NULL, rev_timestamp, fetched_at, record_id)) AS dump_name,
         arg_max(rev_timestamp, (rev_timestamp IS NOT NULL, rev_timestamp, fetched_at, record_id)) AS rev_timestamp,
         count(*) AS records
  FROM cands WHERE title <> '' GROUP BY title
),
titles AS (
  SELECT record_id, xml,
    CASE WHEN instr(xml, '<title>') > 0
          AND instr(substr(xml, instr(xml, '<title>') + 7), '</title>') > 0
         THEN substr(xml, instr(xml, '<title>') + 7,
                     instr(substr(xml, instr(xml, '<title>') + 7), '</title>') - 1)
         ELSE '' END AS raw_title
  FROM records
),
bodies AS (
  SELECT record_id, raw_title, replace(raw_title, ' ', '_') AS title,
    CASE WHEN instr(xml, '<text') > 0 AND instr(substr(xml, instr(xml, '<text') + 1), '</text>') > 0
         THEN substr(xml, instr(xml, '<text'), instr(substr(xml, instr(xml, '<text') + 1), '</text>'))
         END AS body
  FROM titles
),
spans AS (
  SELECT record_id, title,
    list_transform(
      list_filter(regexp_extract_all(body, '(?s)\[\[(?:.*?\]\]|.*)', 0), lambda m: suffix(m, ']]')),
      lambda m: substr(m, 3, length(m) - 4)) AS spans
  FROM bodies WHERE title <> ''
),
links AS (
  SELECT record_id, title,
    coalesce(list_sort(list_distinct(
      list_transform(
        list_filter(
          list_transform(list_filter(spans, lambda s: instr(s, ':') = 0 AND instr(s, '#') = 0),
                         lambda s: split_part(s, '|', 1)),
          lambda t: regexp_matches(t, '[^\x{00}-\x{20}]')),
        lambda t: replace(t, ' ', '_')))), []) AS links
  FROM spans WHERE record_id IN (SELECT record_id FROM winners)
),
pairs AS (SELECT record_id, title AS src, unnest(links) AS dst FROM links),
pages AS (SELECT title FROM winners),
edges AS (SELECT record_id, src, dst FROM pairs WHERE dst IN (SELECT title FROM pages)),
outd AS (SELECT src AS title, count(*) AS out_degree FROM edges GROUP BY src),
ind AS (SELECT dst AS title, count(*) AS in_degree FROM edges GROUP BY dst),
roles AS (
  SELECT v.title, coalesce(o.out_degree, 0) AS out_degree, coalesce(i.in_degree, 0) AS in_degree
  FROM pages v LEFT JOIN outd o USING (title) LEFT JOIN ind i USING (title)
),
listed AS (SELECT title FROM roles WHERE out_degree > 0 OR in_degree = 0),
wedges AS (SELECT e.src, e.dst, o.out_degree FROM edges e JOIN outd o ON o.title = e.src),
n AS (SELECT (SELECT count(*)::DOUBLE FROM listed) AS n),
r0 AS MATERIALIZED (SELECT title, 1.0::DOUBLE / n AS rank FROM listed, n),
r1 AS MATERIALIZED (
  SELECT v.title, 0.85::DOUBLE * coalesce(s.inbound, 0.0) + (1.0::DOUBLE - 0.85::DOUBLE) / n.n AS rank
  FROM pages v CROSS JOIN n
  LEFT JOIN (SELECT w.dst AS title, CAST(sum(CAST(r.rank / w.out_degree AS DECIMAL(38,30))) AS DOUBLE) AS inbound
             FROM wedges w JOIN r0 r ON r.title = w.src GROUP BY w.dst) s USING (title)
),
r2 AS MATERIALIZED (
  SELECT v.title, 0.85::DOUBLE * coalesce(s.inbound, 0.0) + (1.0::DOUBLE - 0.85::DOUBLE) / n.n AS rank
  FROM pages v CROSS JOIN n
  LEFT JOIN (SELECT w.dst AS title, CAST(sum(CAST(r.rank / w.out_degree AS DECIMAL(38,30))) AS DOUBLE) AS inbound
             FROM wedges w JOIN r1 r ON r.title = w.src GROUP BY w.dst) s USING (title)
),
r3 AS MATERIALIZED (
  SELECT v.title, 0.85::DOUBLE * coalesce(s.inbound, 0.0) + (1.0::DOUBLE - 0.85::DOUBLE) / n.n AS rank
  FROM pages v CROSS JOIN n
  LEFT JOIN (SELECT w.dst AS title, CAST(sum(CAST(r.rank / w.out_degree AS DECIMAL(38,30))) AS DOUBLE) AS inbound
             FROM wedges w JOIN r2 r ON r.title = w.src GROUP BY w.dst) s USING (title)
),
r4 AS MATERIALIZED (
  SELECT v.title, 0.85::DOUBLE * coalesce(s.inbound, 0.0) + (1.0::DOUBLE - 0.85::DOUBLE) / n.n AS rank
  FROM pages v CROSS JOIN n
  LEFT JOIN (SELECT w.dst AS title, CAST(sum(CAST(r.rank / w.out_degree AS DECIMAL(38,30))) AS DOUBLE) AS inbound
             FROM wedges w JOIN r3 r ON r.title = w.src GROUP BY w.dst) s USING (title)
),
r5 AS MATERIALIZED (
  SELECT v.title, 0.85::DOUBLE * coalesce(s.inbound, 0.0) + (1.0::DOUBLE - 0.85::DOUBLE) / n.n AS rank
  FROM pages v CROSS JOIN n
  LEFT JOIN (SELECT w.dst AS title, CAST(sum(CAST(r.rank / w.out_degree AS DECIMAL(38,30))) AS DOUBLE) AS inbound
             FROM wedges w JOIN r4 r ON r.title = w.src GROUP BY w.dst) s USING (title)
),
r6 AS MATERIALIZED (
  SELECT v.title, 0.85::DOUBLE * coalesce(s.inbound, 0.0) + (1.0::DOUBLE - 0.85::DOUBLE) / n.n AS rank
  FROM pages v CROSS JOIN n
  LEFT JOIN (SELECT w.dst AS title, CAST(sum(CAST(r.rank / w.out_degree AS DECIMAL(38,30))) AS DOUBLE) AS inbound
             FROM wedges w JOIN r5 r ON r.title = w.src GROUP BY w.dst) s USING (title)
),
r7 AS MATERIALIZED (
  SELECT v.title, 0.85::DOUBLE * coalesce(s.inbound, 0.0) + (1.0::DOUBLE - 0.85::DOUBLE) / n.n AS rank
  FROM pages v CROSS JOIN n
  LEFT JOIN (SELECT w.dst AS title, CAST(sum(CAST(r.rank / w.out_degree AS DECIMAL(38,30))) AS DOUBLE) AS inbound
             FROM wedges w JOIN r6 r ON r.title = w.src GROUP BY w.dst) s USING (title)
),
r8 AS MATERIALIZED (
  SELECT v.title, 0.85::DOUBLE * coalesce(s.inbound, 0.0) + (1.0::DOUBLE - 0.85::DOUBLE) / n.n AS rank
  FROM pages v CROSS JOIN n
  LEFT JOIN (SELECT w.dst AS title, CAST(sum(CAST(r.rank / w.out_degree AS DECIMAL(38,30))) AS DOUBLE) AS inbound
             FROM wedges w JOIN r7 r ON r.title = w.src GROUP BY w.dst) s USING (title)
)
SELECT title, rank FROM r8
