WITH req AS (
  SELECT request_id, regexp_replace(texto, '^\s+|\s+$', '', 'g') AS term, coalesce(limite, 30) AS lim
  FROM searches WHERE texto IS NOT NULL AND regexp_replace(texto, '^\s+|\s+$', '', 'g') <> ''
    AND coalesce(limite, 30) > 0
),
prod AS (SELECT DISTINCT productos_ean, productos_descripcion FROM snap_prices
         WHERE productos_ean IS NOT NULL AND productos_descripcion IS NOT NULL),
hits AS (
  SELECT r.request_id, r.lim, p.productos_ean, p.productos_descripcion,
         row_number() OVER (PARTITION BY r.request_id ORDER BY p.productos_descripcion, p.productos_ean) AS rk
  FROM req r JOIN prod p ON lower(p.productos_descripcion) LIKE '%' || lower(r.term) || '%'
)
SELECT request_id, CAST(rk AS INTEGER) AS result_rank, productos_ean, productos_descripcion FROM hits WHERE rk <= lim
