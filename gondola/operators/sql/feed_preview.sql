SELECT line_id, id_comercio, id_bandera, id_sucursal, id_producto, productos_ean, productos_descripcion,
       productos_marca, productos_precio_lista, productos_precio_referencia, productos_precio_unitario_promo1,
       productos_precio_unitario_promo2
FROM rp WHERE archive = (SELECT archive FROM cur)
  AND inner_zip = (SELECT inner_zip FROM outer_zips WHERE archive = (SELECT archive FROM cur)
                   ORDER BY entry_order, inner_zip LIMIT 1)
ORDER BY line_id LIMIT 5
