-- Maximal runs of consecutive incomplete years per catalog lease.
WITH bounds AS (
  SELECT (year(max(fetched_at)) - 15)::INT AS start_year, year(max(fetched_at))::INT AS end_year FROM captures
), lk AS (SELECT DISTINCT district || '/' || lease_number AS lease_key FROM leases),
yrs AS (
  SELECT lk.lease_key, y.year::INT AS year FROM lk, bounds b, range(b.start_year, b.end_year + 1) y(year)
), m AS (SELECT lease_key, year, bit_or(month_mask) AS mask FROM month_masks GROUP BY lease_key, year),
cov AS (
  SELECT yrs.lease_key, yrs.year, bit_count(coalesce(m.mask, 0) & 4095)::INT AS held
  FROM yrs LEFT JOIN m ON m.lease_key = yrs.lease_key AND m.year = yrs.year
)
, inc AS (SELECT lease_key, year, year - row_number() OVER (PARTITION BY lease_key ORDER BY year) AS grp FROM cov WHERE held < 12)
SELECT lease_key, min(year)::INT AS first_year, max(year)::INT AS last_year, count(*)::INT AS years
FROM inc GROUP BY lease_key, grp
