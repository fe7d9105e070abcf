-- Feed rows per event date, NULL times in their own group.
SELECT CAST(event_timestamp AS DATE) AS event_date, count(*) AS rows FROM aug_feed GROUP BY 1
