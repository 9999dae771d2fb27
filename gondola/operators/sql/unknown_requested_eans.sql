WITH asked AS (
  SELECT ean, count(DISTINCT request_id) AS n FROM (SELECT request_id, unnest(eans) AS ean FROM baskets)
  WHERE ean IS NOT NULL GROUP BY ean
  UNION ALL
  SELECT ean, count(DISTINCT request_id) FROM details WHERE ean IS NOT NULL GROUP BY ean
)
SELECT ean, sum(n)::BIGINT AS requests FROM asked
WHERE ean NOT IN (SELECT productos_ean FROM snap_prices WHERE productos_ean IS NOT NULL)
GROUP BY ean
