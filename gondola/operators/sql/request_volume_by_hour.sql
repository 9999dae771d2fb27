SELECT kind, make_timestamp((epoch_us(requested_at) // 3600000000) * 3600000000) AS hour_start, count(*) AS requests
FROM (SELECT 'search' AS kind, requested_at FROM searches
      UNION ALL SELECT 'basket', requested_at FROM baskets
      UNION ALL SELECT 'detail', requested_at FROM details)
GROUP BY ALL
