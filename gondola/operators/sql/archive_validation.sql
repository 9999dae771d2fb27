SELECT DISTINCT archive, NULL::VARCHAR AS inner_zip, 'no_inner_zip' AS problem FROM feed_members
WHERE archive NOT IN (SELECT archive FROM outer_zips)
UNION ALL
SELECT z.archive, z.inner_zip, k.problem
FROM outer_zips z CROSS JOIN (VALUES ('prices', 'no_price_member'), ('merchants', 'no_merchant_member'),
                                     ('branches', 'no_branch_member')) k(kind, problem)
WHERE NOT EXISTS (SELECT 1 FROM routing r WHERE r.archive = z.archive AND r.inner_zip = z.inner_zip AND r.table_kind = k.kind)
UNION ALL
SELECT archive, inner_zip, 'price_key_missing' FROM routing
WHERE table_kind = 'prices' AND NOT (
  list_contains(coalesce(list_transform(string_split(header, '|'), lambda x: lower(trim(x))), []), 'productos_ean')
  AND list_contains(coalesce(list_transform(string_split(header, '|'), lambda x: lower(trim(x))), []), 'id_comercio')
  AND list_contains(coalesce(list_transform(string_split(header, '|'), lambda x: lower(trim(x))), []), 'id_bandera'))
