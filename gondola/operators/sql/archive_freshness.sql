SELECT archive, min(feed_date) AS feed_date, count(*) AS inner_zips, min(published_at) AS first_published,
       max(published_at) AS last_published,
       count(*) FILTER (WHERE epoch_us(published_at) >= epoch_us(CAST(feed_date + 1 AS TIMESTAMP))) AS late_inner_zips
FROM feed_members WHERE member_path IS NULL AND inner_zip LIKE '%.zip' GROUP BY archive
