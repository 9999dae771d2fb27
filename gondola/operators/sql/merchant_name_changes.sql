WITH n AS (
  SELECT id_comercio, id_bandera, archive, min(feed_date) AS feed_date, min(comercio_bandera_nombre) AS name
  FROM merchants_all WHERE id_comercio IS NOT NULL AND id_bandera IS NOT NULL
  GROUP BY id_comercio, id_bandera, archive
),
l AS (
  SELECT *, lag(name) OVER w AS old_name, row_number() OVER w AS rn FROM n
  WINDOW w AS (PARTITION BY id_comercio, id_bandera ORDER BY feed_date, archive)
)
SELECT id_comercio, id_bandera, feed_date, old_name, name AS new_name FROM l
WHERE rn > 1 AND old_name IS DISTINCT FROM name
