-- One catalog row per lease of the district lists: the first listing by file name, then line, wins.
SELECT lease_number, district, name, well_type FROM (
  SELECT *, row_number() OVER (PARTITION BY district, lease_number ORDER BY source_file, line_no) AS rn FROM leases
) WHERE rn = 1
ORDER BY district, lease_number
