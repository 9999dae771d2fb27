WITH req AS (
  SELECT request_id, texto, regexp_replace(texto, '^\s+|\s+$', '', 'g') AS term
  FROM searches WHERE texto IS NOT NULL AND regexp_replace(texto, '^\s+|\s+$', '', 'g') <> ''
),
prod AS (SELECT DISTINCT productos_descripcion FROM snap_prices
         WHERE productos_ean IS NOT NULL AND productos_descripcion IS NOT NULL)
SELECT request_id, texto FROM req r
WHERE NOT EXISTS (SELECT 1 FROM prod p WHERE lower(p.productos_descripcion) LIKE '%' || lower(r.term) || '%')
