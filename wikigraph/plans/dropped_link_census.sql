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
edges AS (SELECT record_id, src, dst FROM pairs WHERE dst IN (SELECT title FROM pages))
,
flat AS (
  SELECT s.record_id, i AS seq, s.spans[i] AS span,
         replace(split_part(s.spans[i], '|', 1), ' ', '_') AS target
  FROM spans s, range(1, coalesce(len(s.spans), 0) + 1) t(i)
),
classified AS (
  SELECT CASE
    WHEN instr(span, ':') > 0 OR instr(span, '#') > 0 THEN 'namespace_or_anchor'
    WHEN NOT regexp_matches(split_part(span, '|', 1), '[^\x{00}-\x{20}]') THEN 'blank'
    WHEN EXISTS (SELECT 1 FROM flat f2 WHERE f2.record_id = flat.record_id AND f2.seq < flat.seq
                 AND f2.target = flat.target AND instr(f2.span, ':') = 0 AND instr(f2.span, '#') = 0
                 AND regexp_matches(split_part(f2.span, '|', 1), '[^\x{00}-\x{20}]')) THEN 'repeat'
    WHEN target NOT IN (SELECT title FROM pages) THEN 'red'
    ELSE 'edge' END AS reason
  FROM flat
)
SELECT reason, count(*) AS spans FROM classified GROUP BY reason
