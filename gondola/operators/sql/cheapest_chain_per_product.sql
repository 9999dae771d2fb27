SELECT c.productos_ean, c.comercio_bandera_nombre, c.precio_minimo, e.n AS chains_offering
FROM cmp c JOIN (SELECT productos_ean, min(precio_minimo) AS best, count(*) AS n FROM cmp GROUP BY productos_ean) e
  ON c.productos_ean = e.productos_ean AND c.precio_minimo = e.best
