-- Every feed row as a logistics record.
SELECT shipment_id, order_id, origin_lat, origin_lng, destination_lat, destination_lng, status,
       event_timestamp, estimated_delivery_date, actual_delivery_date, delay_hours, shipping_carrier,
       shipping_time_days, shipping_cost, shipping_carrier_original, shipping_cost_original, location
FROM aug_feed
