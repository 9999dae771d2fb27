WITH a AS (SELECT DISTINCT archive, comercio_bandera_nombre, productos_ean FROM counting_all
           WHERE archive IN (SELECT archive FROM cur UNION ALL SELECT archive FROM prev)),
o AS (SELECT * FROM a WHERE archive = (SELECT archive FROM prev)),
n AS (SELECT * FROM a WHERE archive = (SELECT archive FROM cur))
SELECT comercio_bandera_nombre, productos_ean, 'dropped' AS change FROM o
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.comercio_bandera_nombre IS NOT DISTINCT FROM o.comercio_bandera_nombre AND n.productos_ean = o.productos_ean)
UNION ALL
SELECT comercio_bandera_nombre, productos_ean, 'added' FROM n
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.comercio_bandera_nombre IS NOT DISTINCT FROM n.comercio_bandera_nombre AND o.productos_ean = n.productos_ean)
