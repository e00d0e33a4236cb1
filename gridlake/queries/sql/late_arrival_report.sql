SELECT grid_id, received_month, count(*) AS reading_count,
       avg(delay) AS avg_delay_hours, max(delay) AS max_delay_hours,
       count(*) FILTER (datetime < received_month) AS past_month_count,
       count(*) FILTER (datetime < newest) AS out_of_order_count
FROM (
    SELECT *, date_trunc('month', received_at)::DATE AS received_month,
           (epoch_us(received_at) - epoch_us(datetime)) / 3600e6 AS delay,
           max(datetime) OVER (PARTITION BY grid_id ORDER BY seq) AS newest
    FROM $first_arrivals
)
GROUP BY grid_id, received_month
