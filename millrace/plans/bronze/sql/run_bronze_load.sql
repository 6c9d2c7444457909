SELECT l.load_no, source_system, source_table,
    count(*) FILTER (w.load_no = l.load_no AND is_valid) AS rows_staged,
    count(*) FILTER (w.load_no = l.load_no AND NOT is_valid) AS rows_rejected,
    max(change_time) FILTER (w.load_no <= l.load_no AND is_valid) AS watermark
FROM (SELECT *, unnest([1, 2]) AS load_no FROM erp_feeds) l
LEFT JOIN watermark_loads w USING (source_system, source_table)
GROUP BY ALL
