SELECT comercio_bandera_nombre, count(*) AS counting_lines,
       count(*) FILTER (WHERE productos_precio_unitario_promo1 > 0 AND productos_precio_unitario_promo1 < productos_precio_lista) AS promo_lines,
       avg(1 - productos_precio_unitario_promo1 / productos_precio_lista)
         FILTER (WHERE productos_precio_unitario_promo1 > 0 AND productos_precio_unitario_promo1 < productos_precio_lista) AS mean_discount
FROM counting GROUP BY comercio_bandera_nombre
