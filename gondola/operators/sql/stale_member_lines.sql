SELECT p.archive, p.inner_zip, p.member_path, count(*) AS lines
FROM feed_prices p
WHERE NOT EXISTS (SELECT 1 FROM routing r WHERE r.table_kind = 'prices' AND r.archive = p.archive
                  AND r.inner_zip = p.inner_zip AND r.member_path = p.member_path)
GROUP BY ALL
