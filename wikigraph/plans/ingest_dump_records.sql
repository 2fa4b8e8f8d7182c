WITH records AS (
  SELECT record_id, any_value(dump_name) AS dump_name, any_value(fetched_at) AS fetched_at,
         any_value(xml) AS xml, count(*) AS copies
  FROM dump_records GROUP BY record_id
),
parts AS (
  SELECT *, CASE WHEN instr(xml, '<revision>') > 0 THEN
      CASE WHEN instr(substr(xml, instr(xml, '<revision>')), '</revision>') > 0
           THEN substr(substr(xml, instr(xml, '<revision>')), 1, instr(substr(xml, instr(xml, '<revision>')), '</revision>') - 1)
           ELSE substr(xml, instr(xml, '<revision>')) END END AS rev
  FROM records
)
SELECT record_id, dump_name,
  TRY_CAST(strptime(regexp_extract(dump_name, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), '%Y%m%d') AS DATE) AS dump_date,
  fetched_at,
  CASE WHEN xml IS NOT NULL THEN replace(coalesce(CASE WHEN instr(xml, '<title>') > 0 AND instr(substr(xml, instr(xml, '<title>') + 7), '</title>') > 0 THEN substr(xml, instr(xml, '<title>') + 7, instr(substr(xml, instr(xml, '<title>') + 7), '</title>') - 1) END, ''), ' ', '_') END AS title,
  TRY_CAST(CASE WHEN instr(rev, '<timestamp>') > 0 AND instr(substr(rev, instr(rev, '<timestamp>') + 11), '</timestamp>') > 0 THEN substr(rev, instr(rev, '<timestamp>') + 11, instr(substr(rev, instr(rev, '<timestamp>') + 11), '</timestamp>') - 1) END AS TIMESTAMPTZ) AS rev_timestamp,
  copies
FROM parts
