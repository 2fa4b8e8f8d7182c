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
)
SELECT title, record_id, dump_name, rev_timestamp, records FROM winners
