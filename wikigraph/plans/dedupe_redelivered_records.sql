SELECT record_id, any_value(dump_name) AS dump_name, any_value(byte_offset) AS byte_offset,
       any_value(fetched_at) AS fetched_at, count(*) AS copies
FROM dump_records GROUP BY record_id
