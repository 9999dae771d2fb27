WITH cells AS (
  SELECT 'id_comercio' AS column_name, id_comercio AS raw_value FROM feed_prices
  UNION ALL SELECT 'id_bandera', id_bandera FROM feed_prices
  UNION ALL SELECT 'id_sucursal', id_sucursal FROM feed_prices
  UNION ALL SELECT 'id_producto', id_producto FROM feed_prices
  UNION ALL SELECT 'productos_ean', productos_ean FROM feed_prices
  UNION ALL SELECT 'id_comercio', id_comercio FROM feed_branches
  UNION ALL SELECT 'id_bandera', id_bandera FROM feed_branches
  UNION ALL SELECT 'id_sucursal', id_sucursal FROM feed_branches
  UNION ALL SELECT 'id_comercio', id_comercio FROM feed_merchants
  UNION ALL SELECT 'id_bandera', id_bandera FROM feed_merchants
)
SELECT column_name, raw_value, nullif(regexp_replace(raw_value, '\.0$', ''), 'nan') AS cleaned, count(*) AS lines
FROM cells GROUP BY column_name, raw_value
