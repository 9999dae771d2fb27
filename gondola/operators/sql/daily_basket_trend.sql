WITH m AS (
  SELECT feed_date, comercio_bandera_nombre, productos_ean, min(productos_precio_lista) AS mn
  FROM counting_all WHERE productos_ean IN (SELECT productos_ean FROM popular)
  GROUP BY feed_date, comercio_bandera_nombre, productos_ean
)
SELECT feed_date, comercio_bandera_nombre, CAST(round(sum(CAST(mn AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_carrito,
       count(*) AS productos_encontrados
FROM m GROUP BY feed_date, comercio_bandera_nombre HAVING count(*) = 3
