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
SELECT record_id, replace(raw_title, ' ', '_') AS title FROM titles
