SELECT DISTINCT * FROM sap_sales_orders
