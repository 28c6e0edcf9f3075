-- Discovery progress per district and overall: total, done and pending searches, leases found, completeness.
WITH grid AS (
  SELECT d.district, p.pattern FROM districts d CROSS JOIN (SELECT DISTINCT pattern FROM patterns) p
), done AS (SELECT DISTINCT district, pattern FROM searches_done),
per AS (
  SELECT g.district, count(*) AS total, count(dn.pattern) AS done
  FROM grid g LEFT JOIN done dn ON dn.district = g.district AND dn.pattern = g.pattern
  GROUP BY g.district
), found AS (
  SELECT district, count(DISTINCT lease_number) AS leases FROM leases GROUP BY district
), rows_ AS (
  SELECT per.district, per.total, per.done, per.total - per.done AS pending, coalesce(f.leases, 0) AS leases
  FROM per LEFT JOIN found f USING (district)
)
SELECT district, total, done, pending, leases, pending = 0 AS complete FROM rows_
UNION ALL
SELECT NULL, sum(total)::BIGINT, sum(done)::BIGINT, sum(pending)::BIGINT, sum(leases)::BIGINT, sum(pending) = 0 FROM rows_
