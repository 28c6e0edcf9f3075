-- Catalog leases listed with more than one well type.
WITH k AS (
  SELECT district, CASE WHEN ltrim(lease_number, '0') = '' THEN '0' ELSE ltrim(lease_number, '0') END AS lease_number,
         well_type, source_file, line_no
  FROM leases
)
SELECT district, lease_number, list_sort(list_distinct(list(well_type))) AS types, count(*) AS rows,
  arg_min(well_type, (source_file, line_no)) AS first_type
FROM k GROUP BY district, lease_number
HAVING count(DISTINCT well_type) > 1
