WITH m AS (
  SELECT id_comercio, id_bandera, id_sucursal, comercio_bandera_nombre, productos_ean,
         min(productos_precio_lista) AS mn
  FROM counting
  WHERE id_sucursal IS NOT NULL AND productos_ean IN (SELECT productos_ean FROM popular)
  GROUP BY ALL
)
SELECT id_comercio, id_bandera, id_sucursal, comercio_bandera_nombre,
       CAST(round(sum(CAST(mn AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_carrito, count(*) AS productos_encontrados
FROM m GROUP BY id_comercio, id_bandera, id_sucursal, comercio_bandera_nombre HAVING count(*) = 3
ORDER BY total_carrito, comercio_bandera_nombre NULLS LAST, id_comercio NULLS LAST, id_bandera NULLS LAST, id_sucursal NULLS LAST
