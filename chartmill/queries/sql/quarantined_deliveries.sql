-- uses: delivered_records
SELECT r.file_id, r.file_name, r.record_no, len(r.fields)::INT AS n_fields,
       len(h.fields)::INT AS n_expected, r.record
FROM delivered_records r
JOIN delivered_records h ON h.file_id = r.file_id AND h.record_no = 0
WHERE len(r.fields) <> len(h.fields)
