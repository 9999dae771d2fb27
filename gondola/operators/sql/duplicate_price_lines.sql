SELECT inner_zip, id_comercio, id_bandera, id_sucursal, id_producto, productos_ean, productos_descripcion,
       productos_marca, productos_precio_lista, productos_precio_referencia, productos_precio_unitario_promo1,
       productos_precio_unitario_promo2, count(*) AS copies
FROM rp WHERE archive = (SELECT archive FROM cur)
GROUP BY ALL HAVING count(*) > 1
