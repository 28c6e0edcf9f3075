-- One download request per catalog lease with an incomplete year, spanning its first to last incomplete year.
WITH bounds AS (
  SELECT (year(max(fetched_at)) - 15)::INT AS start_year, year(max(fetched_at))::INT AS end_year FROM captures
), cat AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY district, lease_number ORDER BY source_file, line_no) AS rn FROM leases)
  WHERE rn = 1
), yrs AS (
  SELECT cat.district || '/' || cat.lease_number AS lease_key, y.year::INT AS year
  FROM cat, bounds b, range(b.start_year, b.end_year + 1) y(year)
), m AS (SELECT lease_key, year, bit_or(month_mask) AS mask FROM month_masks GROUP BY lease_key, year),
cov AS (
  SELECT yrs.lease_key, yrs.year, bit_count(coalesce(m.mask, 0) & 4095)::INT AS held
  FROM yrs LEFT JOIN m ON m.lease_key = yrs.lease_key AND m.year = yrs.year
), agg AS (
  SELECT lease_key, min(year) FILTER (WHERE held < 12) AS first_year, max(year) FILTER (WHERE held < 12) AS last_year,
    count(*) FILTER (WHERE held < 12)::INT AS missing_years, sum(held)::INT AS held_months
  FROM cov GROUP BY lease_key
)
SELECT a.lease_key, lpad(c.lease_number, greatest(5, length(c.lease_number))::INT, '0') AS lease_number,
  coalesce(d.form_code, c.district) AS form_code,
  CASE WHEN c.well_type = 'Oil' THEN 'Oil' ELSE 'Gas' END AS well_type,
  make_date(a.first_year, 1, 1) AS start_date, make_date(a.last_year, 12, 31) AS end_date,
  a.missing_years, a.held_months
FROM agg a JOIN cat c ON c.district || '/' || c.lease_number = a.lease_key
LEFT JOIN districts d ON d.district = c.district
WHERE a.missing_years > 0
