WITH m AS (
  SELECT productos_ean, comercio_bandera_nombre, productos_descripcion, min(productos_precio_lista) AS precio_minimo
  FROM counting GROUP BY ALL
)
SELECT d.request_id,
       CAST(row_number() OVER (PARTITION BY d.request_id ORDER BY m.precio_minimo, m.comercio_bandera_nombre NULLS LAST,
                                m.productos_descripcion NULLS LAST) AS INTEGER) AS result_rank,
       m.comercio_bandera_nombre, m.productos_descripcion, m.precio_minimo
FROM details d JOIN m ON m.productos_ean = d.ean
