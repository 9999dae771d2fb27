SELECT DISTINCT productos_ean, productos_descripcion FROM snap_prices
WHERE productos_ean IS NOT NULL AND lower(productos_descripcion) LIKE '%leche%'
ORDER BY productos_descripcion, productos_ean LIMIT 30
