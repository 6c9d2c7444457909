SELECT DISTINCT change_id, load_no, source_system, natural_key, modified_ts AS last_modified,
    is_deleted, vbeln, kunnr, audat, netwr, wkurs, waers, bstnk, statu
FROM sap_sales_orders JOIN watermark_loads USING (change_id)
WHERE feed = 'sap_sales_orders' AND load_no IS NOT NULL
