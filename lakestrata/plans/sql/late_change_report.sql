-- Change-feed lateness per UTC arrival day.
SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date, count(*) AS changes,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(changed_at) > 86400000000) AS late_changes,
       max((epoch_us(arrived_at) - epoch_us(changed_at)) / 1e6) AS max_delay_seconds
FROM (SELECT DISTINCT * FROM cust_updates) GROUP BY 1
