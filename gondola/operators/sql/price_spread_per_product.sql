SELECT productos_ean, count(*) AS chains, min(precio_minimo) AS min_price, max(precio_minimo) AS max_price,
       max(precio_minimo) / min(precio_minimo) AS spread_ratio
FROM cmp GROUP BY productos_ean HAVING count(*) >= 2
