WITH records AS (
  SELECT record_id, any_value(xml) AS xml
  FROM dump_records WHERE xml IS NOT NULL GROUP BY record_id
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
  FROM spans
),
pairs AS (SELECT record_id, title AS src, unnest(links) AS dst FROM links),
pages AS (SELECT DISTINCT title FROM links),
edges AS (SELECT record_id, src, dst FROM pairs WHERE dst IN (SELECT title FROM pages)),
outd AS (SELECT src AS title, count(*) AS out_degree FROM edges GROUP BY src),
ind AS (SELECT dst AS title, count(*) AS in_degree FROM edges GROUP BY dst),
roles AS (
  SELECT v.title, coalesce(o.out_degree, 0) AS out_degree, coalesce(i.in_degree, 0) AS in_degree
  FROM pages v LEFT JOIN outd o USING (title) LEFT JOIN ind i USING (title)
),
listed AS (SELECT title FROM roles WHERE out_degree > 0 OR in_degree = 0)
,
n AS (SELECT count(*)::DOUBLE AS n FROM listed),
inbound AS (SELECT e.dst AS title, CAST(sum(CAST((1.0::DOUBLE / n.n) / o.out_degree AS DECIMAL(38,30))) AS DOUBLE) AS inbound
            FROM edges e JOIN outd o ON o.title = e.src, n GROUP BY e.dst)
SELECT v.title, coalesce(i.inbound, 0.0) AS inbound,
       0.85::DOUBLE * coalesce(i.inbound, 0.0) + (1.0::DOUBLE - 0.85::DOUBLE) / n.n AS rank_1
FROM pages v CROSS JOIN n LEFT JOIN inbound i USING (title)
