SELECT comercio_bandera_nombre, productos_ean, precio_minimo, branches FROM cmp
