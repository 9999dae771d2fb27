SELECT c.comercio_bandera_nombre, avg(c.precio_minimo / e.best) AS price_index, count(*) AS products
FROM cmp c JOIN (SELECT productos_ean, min(precio_minimo) AS best, count(*) AS n FROM cmp GROUP BY productos_ean) e
  ON c.productos_ean = e.productos_ean
WHERE e.n >= 2
GROUP BY c.comercio_bandera_nombre
