-- One row per lease, year and month held in the saved month masks.
SELECT DISTINCT lease_key, year, (b + 1)::INT AS month, make_date(year, (b + 1)::INT, 1) AS period
FROM month_masks, range(0, 12) r(b)
WHERE (month_mask >> b) & 1 = 1
