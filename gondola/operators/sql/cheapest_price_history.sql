SELECT productos_ean, feed_date, min(precio_minimo) AS precio_minimo, count(*) AS chains FROM (
  SELECT feed_date, comercio_bandera_nombre, productos_ean, min(productos_precio_lista) AS precio_minimo
  FROM counting_all GROUP BY feed_date, comercio_bandera_nombre, productos_ean
) GROUP BY productos_ean, feed_date
