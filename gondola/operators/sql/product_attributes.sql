SELECT nullif(regexp_replace(productos_ean, '\.0$', ''), 'nan') AS productos_ean, productos_descripcion, productos_marca,
       nullif(regexp_replace(id_producto, '\.0$', ''), 'nan') AS id_producto
FROM rp WHERE archive = (SELECT archive FROM cur)
