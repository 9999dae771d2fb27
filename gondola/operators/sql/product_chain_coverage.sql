SELECT productos_ean,
       count(DISTINCT coalesce(comercio_bandera_nombre, chr(0) || 'null')) AS chains,
       count(DISTINCT CASE WHEN id_sucursal IS NOT NULL THEN id_comercio || chr(1) || id_bandera || chr(1) || id_sucursal END) AS branches
FROM counting GROUP BY productos_ean
