SELECT comercio_bandera_nombre, productos_descripcion, min(productos_precio_lista) AS precio_minimo
FROM counting WHERE productos_ean = (SELECT productos_ean FROM popular1)
GROUP BY comercio_bandera_nombre, productos_descripcion
ORDER BY precio_minimo, comercio_bandera_nombre NULLS LAST, productos_descripcion NULLS LAST
