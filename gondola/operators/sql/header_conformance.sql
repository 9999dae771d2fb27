WITH h AS (
  SELECT archive, inner_zip, table_kind, member_path,
         list_transform(string_split(header, '|'), lambda x: lower(trim(x))) AS normalised,
         coalesce(list_transform(string_split(header, '|'), lambda x: lower(trim(x))), []) AS cols,
         CASE table_kind
           WHEN 'prices' THEN ['productos_ean', 'id_comercio', 'id_bandera', 'id_sucursal', 'productos_precio_lista',
                               'productos_precio_referencia', 'productos_descripcion',
                               'productos_precio_unitario_promo1', 'productos_precio_unitario_promo2']
           WHEN 'branches' THEN ['id_comercio', 'id_bandera', 'id_sucursal', 'sucursales_nombre', 'sucursales_tipo',
                                 'sucursales_calle', 'sucursales_numero']
         END AS allow
  FROM routing
)
SELECT archive, inner_zip, table_kind, member_path, normalised AS normalised_columns,
       CASE WHEN table_kind = 'merchants' THEN []::VARCHAR[] ELSE list_filter(allow, lambda x: NOT list_contains(cols, x)) END AS missing,
       CASE WHEN table_kind = 'merchants' THEN []::VARCHAR[] ELSE list_filter(cols, lambda x: NOT list_contains(allow, x)) END AS extra
FROM h
