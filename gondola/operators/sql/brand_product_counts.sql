SELECT productos_marca, count(DISTINCT nullif(regexp_replace(productos_ean, '\.0$', ''), 'nan')) AS products, count(*) AS lines
FROM rp WHERE archive = (SELECT archive FROM cur) AND productos_marca IS NOT NULL
GROUP BY productos_marca
