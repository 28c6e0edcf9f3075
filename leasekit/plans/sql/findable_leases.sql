-- Catalog leases with every grid search whose name prefix would return them.
WITH cat AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY district, lease_number ORDER BY source_file, line_no) AS rn FROM leases)
  WHERE rn = 1
), grid AS (
  SELECT d.district, p.pattern FROM districts d CROSS JOIN (SELECT DISTINCT pattern FROM patterns) p
)
SELECT g.district, g.pattern, c.lease_number, c.name, c.well_type
FROM grid g JOIN cat c ON c.district = g.district
WHERE length(upper(trim(g.pattern))) >= 3
  AND starts_with(upper(regexp_replace(c.name, '^\s+|\s+$', '', 'g')), upper(regexp_replace(g.pattern, '^\s+|\s+$', '', 'g')))
