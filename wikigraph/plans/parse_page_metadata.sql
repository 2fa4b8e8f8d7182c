WITH records AS (
  SELECT record_id, any_value(xml) AS xml FROM dump_records WHERE xml IS NOT NULL GROUP BY record_id
),
parts AS (
  SELECT record_id, xml,
    CASE WHEN instr(xml, '<revision>') > 0 THEN substr(xml, 1, instr(xml, '<revision>') - 1) ELSE xml END AS head,
    CASE WHEN instr(xml, '<revision>') > 0 THEN
      CASE WHEN instr(substr(xml, instr(xml, '<revision>')), '</revision>') > 0
           THEN substr(substr(xml, instr(xml, '<revision>')), 1, instr(substr(xml, instr(xml, '<revision>')), '</revision>') - 1)
           ELSE substr(xml, instr(xml, '<revision>')) END END AS rev
  FROM records
)
SELECT record_id, coalesce(CASE WHEN instr(xml, '<title>') > 0 AND instr(substr(xml, instr(xml, '<title>') + 7), '</title>') > 0 THEN substr(xml, instr(xml, '<title>') + 7, instr(substr(xml, instr(xml, '<title>') + 7), '</title>') - 1) END, '') AS title,
  TRY_CAST(CASE WHEN instr(head, '<ns>') > 0 AND instr(substr(head, instr(head, '<ns>') + 4), '</ns>') > 0 THEN substr(head, instr(head, '<ns>') + 4, instr(substr(head, instr(head, '<ns>') + 4), '</ns>') - 1) END AS INTEGER) AS ns,
  TRY_CAST(CASE WHEN instr(head, '<id>') > 0 AND instr(substr(head, instr(head, '<id>') + 4), '</id>') > 0 THEN substr(head, instr(head, '<id>') + 4, instr(substr(head, instr(head, '<id>') + 4), '</id>') - 1) END AS BIGINT) AS page_id,
  CASE WHEN regexp_matches(xml, '<redirect\s+title="([^"]*)"') THEN regexp_extract(xml, '<redirect\s+title="([^"]*)"', 1) END AS redirect_title,
  CAST(len(regexp_extract_all(xml, '<revision[\s>]')) AS INTEGER) AS revisions,
  TRY_CAST(CASE WHEN instr(rev, '<id>') > 0 AND instr(substr(rev, instr(rev, '<id>') + 4), '</id>') > 0 THEN substr(rev, instr(rev, '<id>') + 4, instr(substr(rev, instr(rev, '<id>') + 4), '</id>') - 1) END AS BIGINT) AS rev_id,
  TRY_CAST(CASE WHEN instr(rev, '<timestamp>') > 0 AND instr(substr(rev, instr(rev, '<timestamp>') + 11), '</timestamp>') > 0 THEN substr(rev, instr(rev, '<timestamp>') + 11, instr(substr(rev, instr(rev, '<timestamp>') + 11), '</timestamp>') - 1) END AS TIMESTAMPTZ) AS rev_timestamp,
  coalesce(CASE WHEN instr(rev, '<username>') > 0 AND instr(substr(rev, instr(rev, '<username>') + 10), '</username>') > 0 THEN substr(rev, instr(rev, '<username>') + 10, instr(substr(rev, instr(rev, '<username>') + 10), '</username>') - 1) END, CASE WHEN instr(rev, '<ip>') > 0 AND instr(substr(rev, instr(rev, '<ip>') + 4), '</ip>') > 0 THEN substr(rev, instr(rev, '<ip>') + 4, instr(substr(rev, instr(rev, '<ip>') + 4), '</ip>') - 1) END) AS contributor,
  CASE WHEN rev IS NOT NULL THEN regexp_matches(rev, '<minor\s*/>') END AS minor,
  CASE WHEN instr(rev, '<sha1>') > 0 AND instr(substr(rev, instr(rev, '<sha1>') + 6), '</sha1>') > 0 THEN substr(rev, instr(rev, '<sha1>') + 6, instr(substr(rev, instr(rev, '<sha1>') + 6), '</sha1>') - 1) END AS sha1
FROM parts
