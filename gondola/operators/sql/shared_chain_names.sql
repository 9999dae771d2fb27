SELECT comercio_bandera_nombre,
       count(DISTINCT coalesce(id_comercio, chr(0)) || chr(1) || coalesce(id_bandera, chr(0))) AS pair_count,
       list_sort(list_distinct(list(id_comercio) FILTER (WHERE id_comercio IS NOT NULL))) AS merchants
FROM snap_merchants GROUP BY comercio_bandera_nombre
HAVING count(DISTINCT coalesce(id_comercio, chr(0)) || chr(1) || coalesce(id_bandera, chr(0))) > 1
