SELECT id_comercio, id_bandera, comercio_razon_social, comercio_bandera_nombre, comercio_bandera_url, comercio_ultima_actualizacion
FROM snap_merchants
