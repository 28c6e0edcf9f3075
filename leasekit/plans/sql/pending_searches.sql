-- Every district and pattern search not yet done, with the district's form code and list positions.
WITH d AS (
  SELECT district, form_code, row_number() OVER (ORDER BY form_code, district)::INT AS district_order FROM districts
)
SELECT d.district, p.pattern, d.form_code, d.district_order, p.position
FROM d CROSS JOIN (SELECT DISTINCT pattern, position FROM patterns) p
WHERE NOT EXISTS (SELECT 1 FROM searches_done s WHERE s.district = d.district AND s.pattern = p.pattern)
ORDER BY d.district_order, p.position
