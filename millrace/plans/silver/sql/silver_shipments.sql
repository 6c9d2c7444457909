SELECT s.source_system, shipment_number, line_number, s.order_number AS order_natural_key,
    s.ship_date::DATE AS ship_date, quantity_shipped, carrier, tracking_number,
    party_name AS ship_to_name, address AS ship_to_address, city AS ship_to_city,
    postal_code AS ship_to_postal_code
FROM live_shipments s
LEFT JOIN live_orders USING (source_system, order_number)
LEFT JOIN live_customers ON party_id = customer_id
