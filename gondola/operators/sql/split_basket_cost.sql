SELECT productos_ean,
       arg_min(comercio_bandera_nombre, (precio_minimo, comercio_bandera_nombre IS NULL, coalesce(comercio_bandera_nombre, ''))) AS comercio_bandera_nombre,
       min(precio_minimo) AS precio_minimo
FROM cmp WHERE productos_ean IN (SELECT productos_ean FROM popular)
GROUP BY productos_ean
