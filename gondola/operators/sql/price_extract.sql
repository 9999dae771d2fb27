SELECT inner_zip, productos_ean, id_comercio, id_bandera, id_sucursal, productos_precio_lista, productos_precio_referencia,
       productos_descripcion, productos_precio_unitario_promo1, productos_precio_unitario_promo2
FROM snap_prices
