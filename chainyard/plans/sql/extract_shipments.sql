-- Shipment rows that name an order; a NULL status becomes 'pending'. No distinct.
SELECT shipment_id, order_id, origin_lat, origin_lng, destination_lat, destination_lng,
       coalesce(status, 'pending') AS status, event_timestamp, estimated_delivery_date,
       actual_delivery_date, delay_hours, shipping_carrier, shipping_time_days, shipping_cost
FROM aug_feed WHERE order_id IS NOT NULL
