WITH h AS (
  SELECT feed_date, comercio_bandera_nombre, productos_ean, min(productos_precio_lista) AS precio_minimo
  FROM counting_all GROUP BY feed_date, comercio_bandera_nombre, productos_ean
),
d AS (SELECT feed_date, productos_ean, min(precio_minimo) AS best, count(*) AS n FROM h GROUP BY feed_date, productos_ean)
SELECT h.feed_date, h.comercio_bandera_nombre, avg(h.precio_minimo / d.best) AS price_index, count(*) AS products
FROM h JOIN d ON h.feed_date = d.feed_date AND h.productos_ean = d.productos_ean
WHERE d.n >= 2
GROUP BY h.feed_date, h.comercio_bandera_nombre
