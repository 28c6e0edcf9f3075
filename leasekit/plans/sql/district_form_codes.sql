-- Production form code, padded lease number and form well type of every catalog row.
SELECT l.source_file, l.line_no, coalesce(d.form_code, l.district) AS form_code,
  lpad(l.lease_number, greatest(5, length(l.lease_number))::INT, '0') AS form_lease_number,
  CASE WHEN l.well_type = 'Oil' THEN 'Oil' ELSE 'Gas' END AS form_type
FROM leases l LEFT JOIN districts d ON d.district = l.district
