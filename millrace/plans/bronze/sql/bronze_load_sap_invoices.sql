SELECT DISTINCT change_id, load_no, source_system, natural_key, modified_ts AS last_modified,
    is_deleted, invnum, vbeln, fkdat, netwr, mwsbk, kunrg, waers
FROM sap_invoices JOIN watermark_loads USING (change_id)
WHERE feed = 'sap_invoices' AND load_no IS NOT NULL
