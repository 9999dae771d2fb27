WITH k AS (
  SELECT archive, id_comercio, id_bandera, id_sucursal, productos_ean, min(productos_precio_lista) AS p
  FROM prices_all
  WHERE productos_precio_lista > 0 AND id_comercio IS NOT NULL AND id_bandera IS NOT NULL
    AND id_sucursal IS NOT NULL AND productos_ean IS NOT NULL
    AND archive IN (SELECT archive FROM cur UNION ALL SELECT archive FROM prev)
  GROUP BY ALL
)
SELECT o.id_comercio, o.id_bandera, o.id_sucursal, o.productos_ean, o.p AS old_price, n.p AS new_price,
       n.p / o.p - 1 AS change_ratio
FROM k o JOIN k n USING (id_comercio, id_bandera, id_sucursal, productos_ean)
WHERE o.archive = (SELECT archive FROM prev) AND n.archive = (SELECT archive FROM cur) AND o.p <> n.p
