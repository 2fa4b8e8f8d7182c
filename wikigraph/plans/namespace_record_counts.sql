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
)
,
titled AS (SELECT record_id, replace(raw_title, ' ', '_') AS title FROM titles WHERE raw_title <> ''),
assigned AS (
  SELECT t.record_id, t.title, coalesce(n.ns_id, 0) AS ns_id
  FROM titled t LEFT JOIN wiki_namespaces n
    ON instr(t.title, ':') > 0 AND replace(n.prefix, ' ', '_') = split_part(t.title, ':', 1)
)
SELECT n.ns_id, n.prefix, count(a.record_id) AS records, count(DISTINCT a.title) AS titles
FROM wiki_namespaces n LEFT JOIN assigned a ON a.ns_id = n.ns_id
GROUP BY n.ns_id, n.prefix
