SELECT line_id, inner_zip, productos_ean, raw_price, reason FROM (
  SELECT line_id, inner_zip, productos_ean, productos_precio_lista AS raw_price,
    CASE WHEN productos_precio_lista IS NULL OR regexp_replace(productos_precio_lista, '^\s+|\s+$', '', 'g') = '' THEN 'missing'
         WHEN NOT regexp_matches(regexp_replace(productos_precio_lista, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]+)?$') THEN 'unparsable'
         WHEN CAST(regexp_replace(productos_precio_lista, '^\s+|\s+$', '', 'g') AS DOUBLE) <= 0 THEN 'non_positive'
    END AS reason
  FROM rp WHERE archive = (SELECT archive FROM cur)
) WHERE reason IS NOT NULL
