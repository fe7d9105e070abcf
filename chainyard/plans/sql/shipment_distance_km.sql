-- Haversine distance on a 6371 km sphere for rows with four valid coordinates.
SELECT feed_row, shipment_id,
       2 * 6371.0 * asin(sqrt(
         power(sin(radians(destination_lat - origin_lat) / 2), 2)
         + cos(radians(origin_lat)) * cos(radians(destination_lat))
           * power(sin(radians(destination_lng - origin_lng) / 2), 2))) AS distance_km
FROM aug_feed
WHERE origin_lat BETWEEN -90 AND 90 AND destination_lat BETWEEN -90 AND 90
  AND origin_lng BETWEEN -180 AND 180 AND destination_lng BETWEEN -180 AND 180
