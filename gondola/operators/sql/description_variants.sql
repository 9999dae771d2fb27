SELECT productos_ean, count(DISTINCT productos_descripcion) AS variants,
       list_sort(list_distinct(list(productos_descripcion))) AS descriptions
FROM snap_prices WHERE productos_ean IS NOT NULL AND productos_descripcion IS NOT NULL
GROUP BY productos_ean HAVING count(DISTINCT productos_descripcion) > 1
