SELECT b.id_comercio, b.id_bandera, b.id_sucursal, min(b.inner_zip) AS inner_zip FROM branches_all b
WHERE b.archive = (SELECT archive FROM cur)
  AND NOT EXISTS (SELECT 1 FROM snap_prices p WHERE p.productos_precio_lista > 0 AND p.id_comercio = b.id_comercio
                  AND p.id_bandera = b.id_bandera AND p.id_sucursal = b.id_sucursal)
GROUP BY b.id_comercio, b.id_bandera, b.id_sucursal
