-- Saved state summary: distinct leases across both state tables and total months held.
SELECT
  (SELECT count(DISTINCT lease_key) FROM (SELECT lease_key FROM lease_metadata UNION ALL SELECT lease_key FROM month_masks)) AS leases,
  (SELECT coalesce(sum(bit_count(month_mask & 4095)), 0)::BIGINT FROM month_masks) AS months_held,
  (SELECT count(*) FROM lease_metadata) AS leases_with_metadata,
  (SELECT count(DISTINCT lease_key) FROM month_masks) AS leases_with_months
