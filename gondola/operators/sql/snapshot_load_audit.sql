WITH z AS (SELECT inner_zip FROM outer_zips WHERE archive = (SELECT archive FROM cur)),
p AS (
  SELECT inner_zip, count(*) AS price_lines,
    count(*) FILTER (WHERE NOT coalesce(regexp_matches(regexp_replace(productos_precio_lista, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]+)?$'), false)) AS null_prices,
    count(*) FILTER (WHERE NOT coalesce(regexp_matches(regexp_replace(productos_precio_lista, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]+)?$'), false)
                     AND regexp_replace(productos_precio_lista, '^\s+|\s+$', '', 'g') <> '') AS unparsable_prices,
    sum((id_comercio IS NOT NULL AND nullif(regexp_replace(id_comercio, '\.0$', ''), 'nan') IS DISTINCT FROM id_comercio)::INT
      + (id_bandera IS NOT NULL AND nullif(regexp_replace(id_bandera, '\.0$', ''), 'nan') IS DISTINCT FROM id_bandera)::INT
      + (id_sucursal IS NOT NULL AND nullif(regexp_replace(id_sucursal, '\.0$', ''), 'nan') IS DISTINCT FROM id_sucursal)::INT
      + (productos_ean IS NOT NULL AND nullif(regexp_replace(productos_ean, '\.0$', ''), 'nan') IS DISTINCT FROM productos_ean)::INT) AS cleaned_id_cells
  FROM rp WHERE archive = (SELECT archive FROM cur) GROUP BY inner_zip
),
b AS (SELECT inner_zip, count(*) AS n FROM rb WHERE archive = (SELECT archive FROM cur) GROUP BY inner_zip),
m AS (SELECT inner_zip, count(*) AS n FROM rm WHERE archive = (SELECT archive FROM cur) GROUP BY inner_zip),
s AS (
  SELECT f.inner_zip, count(*) AS n FROM feed_prices f
  WHERE f.archive = (SELECT archive FROM cur)
    AND NOT EXISTS (SELECT 1 FROM routing r WHERE r.table_kind = 'prices' AND r.archive = f.archive
                    AND r.inner_zip = f.inner_zip AND r.member_path = f.member_path)
  GROUP BY f.inner_zip
)
SELECT z.inner_zip, coalesce(p.price_lines, 0) AS price_lines, coalesce(b.n, 0) AS branch_lines,
       coalesce(m.n, 0) AS merchant_lines, coalesce(p.null_prices, 0) AS null_prices,
       coalesce(p.unparsable_prices, 0) AS unparsable_prices, coalesce(p.cleaned_id_cells, 0) AS cleaned_id_cells,
       coalesce(s.n, 0) AS skipped_lines
FROM z LEFT JOIN p USING (inner_zip) LEFT JOIN b USING (inner_zip) LEFT JOIN m USING (inner_zip) LEFT JOIN s USING (inner_zip)
