SELECT a.comercio_bandera_nombre AS chain_a, b.comercio_bandera_nombre AS chain_b, count(*) AS shared,
       count(*) / (max(na.n) + max(nb.n) - count(*)) AS jaccard
FROM cmp a JOIN cmp b ON a.productos_ean = b.productos_ean AND a.comercio_bandera_nombre < b.comercio_bandera_nombre
JOIN (SELECT comercio_bandera_nombre, count(*) AS n FROM cmp GROUP BY 1) na ON na.comercio_bandera_nombre = a.comercio_bandera_nombre
JOIN (SELECT comercio_bandera_nombre, count(*) AS n FROM cmp GROUP BY 1) nb ON nb.comercio_bandera_nombre = b.comercio_bandera_nombre
GROUP BY a.comercio_bandera_nombre, b.comercio_bandera_nombre
