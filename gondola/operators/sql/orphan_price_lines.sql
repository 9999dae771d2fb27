SELECT p.line_id, p.id_comercio, p.id_bandera, p.productos_ean FROM prices_all p
WHERE p.archive = (SELECT archive FROM cur)
  AND NOT EXISTS (SELECT 1 FROM snap_merchants m WHERE m.id_comercio = p.id_comercio AND m.id_bandera = p.id_bandera)
