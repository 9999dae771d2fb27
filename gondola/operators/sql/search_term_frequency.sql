SELECT lower(regexp_replace(texto, '^\s+|\s+$', '', 'g')) AS term, count(*) AS requests,
       min(requested_at) AS first_seen, max(requested_at) AS last_seen
FROM searches
WHERE texto IS NOT NULL AND regexp_replace(texto, '^\s+|\s+$', '', 'g') <> ''
GROUP BY 1
