SELECT p.inner_zip, p.id_comercio, p.id_bandera, p.id_sucursal, count(*) AS lines FROM prices_all p
WHERE p.archive = (SELECT archive FROM cur)
  AND NOT EXISTS (SELECT 1 FROM branches_all b WHERE b.archive = p.archive AND b.id_comercio = p.id_comercio
                  AND b.id_bandera = p.id_bandera AND b.id_sucursal = p.id_sucursal)
GROUP BY ALL
