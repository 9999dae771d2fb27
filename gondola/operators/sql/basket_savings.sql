WITH req AS (
  SELECT request_id, eans FROM baskets
  WHERE len(eans) > 0 AND list_count(eans) = len(eans) AND len(list_distinct(eans)) = len(eans)
),
items AS (SELECT request_id, len(eans) AS n_items, unnest(eans) AS ean FROM req),
per AS (
  SELECT i.request_id, c.comercio_bandera_nombre,
         CAST(round(sum(CAST(c.precio_minimo AS DECIMAL(38,10))), 2) AS DOUBLE) AS total_carrito,
         count(*) AS found, max(i.n_items) AS n_items
  FROM items i JOIN cmp c ON c.productos_ean = i.ean
  GROUP BY i.request_id, c.comercio_bandera_nombre
)
SELECT request_id, min(total_carrito) AS cheapest, max(total_carrito) AS dearest,
       CAST(round(CAST(max(total_carrito) AS DECIMAL(38,2)) - CAST(min(total_carrito) AS DECIMAL(38,2)), 2) AS DOUBLE) AS saving,
       count(*) AS chains
FROM per WHERE found = n_items GROUP BY request_id HAVING count(*) >= 2
