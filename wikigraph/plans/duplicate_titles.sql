WITH records AS (
  SELECT record_id, any_value(xml) AS xml, any_value(dump_name) AS dump_name
  FROM dump_records WHERE xml IS NOT NULL GROUP BY record_id
),
titled AS (
  SELECT record_id, dump_name,
    replace(CASE WHEN instr(xml, '<title>') > 0
          AND instr(substr(xml, instr(xml, '<title>') + 7), '</title>') > 0
         THEN substr(xml, instr(xml, '<title>') + 7,
                     instr(substr(xml, instr(xml, '<title>') + 7), '</title>') - 1)
         ELSE '' END, ' ', '_') AS title
  FROM records
)
SELECT title, count(*) AS records, count(DISTINCT dump_name) AS dumps
FROM titled WHERE title <> '' GROUP BY title HAVING count(*) >= 2
