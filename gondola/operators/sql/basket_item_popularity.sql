WITH items AS (SELECT DISTINCT request_id, unnest(eans) AS ean FROM baskets),
c AS (SELECT productos_ean, count(*) AS chains FROM cmp GROUP BY productos_ean)
SELECT i.ean AS productos_ean, count(DISTINCT i.request_id) AS requests, coalesce(max(c.chains), 0) AS chains
FROM items i LEFT JOIN c ON c.productos_ean = i.ean
WHERE i.ean IS NOT NULL GROUP BY i.ean
