WITH req AS (
  SELECT request_id, requested_at, eans FROM baskets
  WHERE len(eans) > 0 AND list_count(eans) = len(eans) AND len(list_distinct(eans)) = len(eans)
),
pick AS (
  SELECT r.request_id, z.inner_zip, arg_max(z.archive, z.feed_date) AS archive
  FROM req r JOIN outer_zips z ON z.published_at <= r.requested_at
  GROUP BY r.request_id, z.inner_zip
),
lines AS (
  SELECT k.request_id, p.productos_ean, p.id_comercio, p.id_bandera, p.productos_precio_lista
  FROM pick k JOIN prices_all p ON p.archive = k.archive AND p.inner_zip = k.inner_zip
  WHERE p.productos_ean IS NOT NULL AND p.productos_precio_lista > 0
),
names AS (
  SELECT DISTINCT k.request_id, m.id_comercio, m.id_bandera, m.comercio_bandera_nombre
  FROM pick k JOIN merchants_all m ON m.archive = k.archive AND m.inner_zip = k.inner_zip
  WHERE m.id_comercio IS NOT NULL AND m.id_bandera IS NOT NULL
),
per_item AS (
  SELECT l.request_id, n.comercio_bandera_nombre, l.productos_ean, min(l.productos_precio_lista) AS mn
  FROM lines l JOIN names n ON n.request_id = l.request_id AND n.id_comercio = l.id_comercio AND n.id_bandera = l.id_bandera
  JOIN (SELECT request_id, unnest(eans) AS ean FROM req) i ON i.request_id = l.request_id AND i.ean = l.productos_ean
  GROUP BY ALL
)
SELECT p.request_id, p.comercio_bandera_nombre,
       CAST(round(sum(CAST(p.mn AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_carrito, count(*) AS productos_encontrados
FROM per_item p JOIN req r ON r.request_id = p.request_id
GROUP BY p.request_id, p.comercio_bandera_nombre, len(r.eans)
HAVING count(*) = len(r.eans)
