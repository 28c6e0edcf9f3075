-- District roster links of each landing page, cut at the first district seen twice.
WITH p AS (
  SELECT capture_id, regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*://[^/]*)', 1) AS origin,
    regexp_extract_all(body, '(?is)<a\s[^>]*?href\s*=\s*"([^"]*)"[^>]*>(.*?)</a>', 1) AS hrefs,
    regexp_extract_all(body, '(?is)<a\s[^>]*?href\s*=\s*"([^"]*)"[^>]*>(.*?)</a>', 2) AS texts
  FROM captures WHERE kind = 'landing' AND error IS NULL
), a AS (
  SELECT capture_id, origin, unnest(range(1, len(hrefs) + 1)) AS pos,
         regexp_replace(unnest(hrefs), '^\s+|\s+$', '', 'g') AS href,
         regexp_replace(unnest(texts), '<[^>]*>', '', 'g') AS text
  FROM p
), links AS (
  SELECT capture_id, origin, pos, href,
    CASE WHEN regexp_full_match(w, '[0-9]+') THEN lpad(w, greatest(2, length(w))::INT, '0') ELSE upper(w) END AS district
  FROM (SELECT *, regexp_extract(text, '(?i)District\s+([0-9a-z]+)', 1) AS w FROM a) s
  WHERE regexp_matches(href, '(?i)\.pdf$') AND w <> ''
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY capture_id, district ORDER BY pos) AS seen FROM links
), cut AS (
  SELECT capture_id, min(CASE WHEN seen > 1 THEN pos END) AS cut_pos FROM ranked GROUP BY capture_id
)
SELECT r.capture_id, r.district,
  CASE WHEN starts_with(r.href, 'http') THEN r.href ELSE r.origin || r.href END AS url
FROM ranked r JOIN cut c USING (capture_id)
WHERE c.cut_pos IS NULL OR r.pos < c.cut_pos
