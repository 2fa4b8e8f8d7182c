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
)
SELECT record_id, CAST(i AS INTEGER) AS seq, spans[i] AS span
FROM spans, range(1, coalesce(len(spans), 0) + 1) t(i)
WHERE instr(spans[i], ':') = 0 AND instr(spans[i], '#') = 0
