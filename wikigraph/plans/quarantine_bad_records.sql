WITH records AS (
  SELECT record_id, any_value(dump_name) AS dump_name, any_value(xml) AS xml FROM dump_records GROUP BY record_id
)
SELECT record_id, dump_name, reason FROM (
  SELECT record_id, dump_name, CASE
    WHEN xml IS NULL THEN 'null_xml'
    WHEN NOT suffix(regexp_replace(xml, '\s+$', ''), '</page>') THEN 'truncated'
    WHEN NOT (instr(xml, '<title>') > 0 AND instr(substr(xml, instr(xml, '<title>') + 7), '</title>') > 0)
         OR instr(substr(xml, instr(xml, '<title>') + 7), '</title>') = 1 THEN 'untitled'
    WHEN (length(xml) - length(replace(xml, '<page', ''))) / 5 > 1 THEN 'merged_pages'
    WHEN NOT (instr(xml, '<text') > 0 AND instr(substr(xml, instr(xml, '<text') + 1), '</text>') > 0) THEN 'no_body'
  END AS reason FROM records) WHERE reason IS NOT NULL
