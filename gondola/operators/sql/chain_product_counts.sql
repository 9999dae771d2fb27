SELECT c.comercio_bandera_nombre, count(*) AS lines,
       count(DISTINCT CASE WHEN p.productos_ean IS NOT NULL AND p.productos_precio_lista > 0 THEN p.productos_ean END) AS products,
       count(DISTINCT CASE WHEN p.id_sucursal IS NOT NULL THEN p.id_comercio || chr(1) || p.id_bandera || chr(1) || p.id_sucursal END) AS branches
FROM snap_prices p JOIN chain_dim c ON p.id_comercio = c.id_comercio AND p.id_bandera = c.id_bandera
GROUP BY c.comercio_bandera_nombre
