SELECT feed, change_id, natural_key, change_time AS last_modified, extracted_at
FROM watermark_loads
WHERE load_no IS NULL AND is_valid
