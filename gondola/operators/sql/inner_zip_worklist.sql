SELECT archive, inner_zip, CAST(row_number() OVER (PARTITION BY archive ORDER BY entry_order, inner_zip) - 1 AS INTEGER) AS work_index
FROM outer_zips
