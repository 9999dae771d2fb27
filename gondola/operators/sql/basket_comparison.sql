SELECT comercio_bandera_nombre, CAST(round(sum(CAST(precio_minimo AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_carrito,
       count(*) AS productos_encontrados
FROM cmp WHERE productos_ean IN (SELECT productos_ean FROM popular)
GROUP BY comercio_bandera_nombre HAVING count(*) = 3
ORDER BY total_carrito, comercio_bandera_nombre NULLS LAST
