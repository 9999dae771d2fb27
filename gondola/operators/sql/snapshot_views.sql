archives AS (
  SELECT archive, max(feed_date) AS d FROM feed_members GROUP BY archive
),
cur AS (SELECT archive FROM archives ORDER BY d DESC, archive DESC LIMIT 1),
prev AS (SELECT archive FROM archives ORDER BY d DESC, archive DESC LIMIT 1 OFFSET 1),
outer_zips AS (
  SELECT * FROM feed_members WHERE member_path IS NULL AND ends_with(inner_zip, '.zip')
  QUALIFY row_number() OVER (PARTITION BY archive, inner_zip ORDER BY header IS NOT NULL, entry_order) = 1
),
cand AS (
  SELECT archive, inner_zip, member_path, entry_order, header,
         lower(regexp_replace(member_path, '^.*/', '')) AS base
  FROM feed_members
  WHERE member_path IS NOT NULL AND ends_with(inner_zip, '.zip') AND NOT ends_with(member_path, '/')
),
routing AS (
  SELECT archive, inner_zip, table_kind,
         arg_min(member_path, entry_order) AS member_path,
         min(entry_order) AS entry_order,
         arg_min_null(header, entry_order) AS header
  FROM (
    SELECT *, 'prices' AS table_kind FROM cand WHERE contains(base, 'productos')
    UNION ALL SELECT *, 'branches' FROM cand WHERE contains(base, 'sucursal')
    UNION ALL SELECT *, 'merchants' FROM cand WHERE contains(base, 'comercio') AND NOT contains(base, 'sucursal')
  ) GROUP BY archive, inner_zip, table_kind
),
rp AS (
  SELECT p.* FROM feed_prices p JOIN routing r
    ON p.archive = r.archive AND p.inner_zip = r.inner_zip AND p.member_path = r.member_path
   AND r.table_kind = 'prices'
),
rb AS (
  SELECT b.* FROM feed_branches b JOIN routing r
    ON b.archive = r.archive AND b.inner_zip = r.inner_zip AND b.member_path = r.member_path
   AND r.table_kind = 'branches'
),
rm AS (
  SELECT m.* FROM feed_merchants m JOIN routing r
    ON m.archive = r.archive AND m.inner_zip = r.inner_zip AND m.member_path = r.member_path
   AND r.table_kind = 'merchants'
),
prices_all AS (
  SELECT archive, feed_date, inner_zip, line_id,
    nullif(regexp_replace(productos_ean, '\.0$', ''), 'nan') AS productos_ean,
    nullif(regexp_replace(id_comercio, '\.0$', ''), 'nan') AS id_comercio,
    nullif(regexp_replace(id_bandera, '\.0$', ''), 'nan') AS id_bandera,
    nullif(regexp_replace(id_sucursal, '\.0$', ''), 'nan') AS id_sucursal,
    CASE WHEN regexp_matches(regexp_replace(productos_precio_lista, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]+)?$')
         THEN CAST(regexp_replace(productos_precio_lista, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS productos_precio_lista,
    CASE WHEN regexp_matches(regexp_replace(productos_precio_referencia, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]+)?$')
         THEN CAST(regexp_replace(productos_precio_referencia, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS productos_precio_referencia,
    productos_descripcion,
    CASE WHEN regexp_matches(regexp_replace(productos_precio_unitario_promo1, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]+)?$')
         THEN CAST(regexp_replace(productos_precio_unitario_promo1, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS productos_precio_unitario_promo1,
    CASE WHEN regexp_matches(regexp_replace(productos_precio_unitario_promo2, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]+)?$')
         THEN CAST(regexp_replace(productos_precio_unitario_promo2, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS productos_precio_unitario_promo2
  FROM rp
),
merchants_all AS (
  SELECT archive, feed_date, inner_zip,
    nullif(regexp_replace(id_comercio, '\.0$', ''), 'nan') AS id_comercio,
    nullif(regexp_replace(id_bandera, '\.0$', ''), 'nan') AS id_bandera,
    comercio_razon_social, comercio_bandera_nombre, comercio_bandera_url, comercio_ultima_actualizacion
  FROM rm
),
branches_all AS (
  SELECT archive, inner_zip,
    nullif(regexp_replace(id_comercio, '\.0$', ''), 'nan') AS id_comercio,
    nullif(regexp_replace(id_bandera, '\.0$', ''), 'nan') AS id_bandera,
    nullif(regexp_replace(id_sucursal, '\.0$', ''), 'nan') AS id_sucursal,
    sucursales_nombre, sucursales_tipo, sucursales_calle, sucursales_numero
  FROM rb
),
snap_prices AS (SELECT * FROM prices_all WHERE archive = (SELECT archive FROM cur)),
prev_prices AS (SELECT * FROM prices_all WHERE archive = (SELECT archive FROM prev)),
snap_merchants AS (SELECT * FROM merchants_all WHERE archive = (SELECT archive FROM cur)),
chain_dim_all AS (
  SELECT DISTINCT archive, id_comercio, id_bandera, comercio_bandera_nombre FROM merchants_all
  WHERE id_comercio IS NOT NULL AND id_bandera IS NOT NULL
),
chain_dim AS (
  SELECT id_comercio, id_bandera, comercio_bandera_nombre FROM chain_dim_all
  WHERE archive = (SELECT archive FROM cur)
),
counting_all AS (
  SELECT p.*, c.comercio_bandera_nombre FROM prices_all p JOIN chain_dim_all c
    ON p.archive = c.archive AND p.id_comercio = c.id_comercio AND p.id_bandera = c.id_bandera
  WHERE p.productos_ean IS NOT NULL AND p.productos_precio_lista > 0
),
counting AS (SELECT * FROM counting_all WHERE archive = (SELECT archive FROM cur)),
cmp AS (
  SELECT comercio_bandera_nombre, productos_ean, min(productos_precio_lista) AS precio_minimo,
         count(DISTINCT id_sucursal) AS branches
  FROM counting GROUP BY comercio_bandera_nombre, productos_ean
),
searches AS (SELECT DISTINCT ON (request_id) * FROM search_requests ORDER BY request_id),
baskets AS (SELECT DISTINCT ON (request_id) * FROM basket_requests ORDER BY request_id),
details AS (SELECT DISTINCT ON (request_id) * FROM detail_requests ORDER BY request_id),
popular AS (
  SELECT ean AS productos_ean FROM (
    SELECT ean, count(DISTINCT request_id) AS c FROM (SELECT request_id, unnest(eans) AS ean FROM baskets)
    WHERE ean IS NOT NULL GROUP BY ean)
  ORDER BY c DESC, productos_ean LIMIT 3
),
popular1 AS (
  SELECT ean AS productos_ean FROM (SELECT ean, count(*) AS c FROM details WHERE ean IS NOT NULL GROUP BY ean)
  ORDER BY c DESC, productos_ean LIMIT 1
),
