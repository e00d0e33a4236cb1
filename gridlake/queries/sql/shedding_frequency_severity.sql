WITH episodes AS (
    SELECT grid_id, date_trunc('month', episode_start)::DATE AS month, count(*) AS episodes,
           avg(hours) AS avg_duration_hours, max(hours) AS max_duration_hours,
           avg(peak_shedding_mw) AS avg_peak_mw
    FROM (
        SELECT *, (epoch_us(episode_end) - epoch_us(episode_start)) / 3600e6 + 1 AS hours
        FROM $shedding_episodes
    )
    GROUP BY ALL
), streaks AS (
    SELECT grid_id, month, count(DISTINCT day) AS days
    FROM (
        SELECT grid_id, date_trunc('month', datetime)::DATE AS month, day(datetime) AS day,
               day - dense_rank() OVER (PARTITION BY grid_id, month ORDER BY day) AS streak
        FROM $finite_history
        WHERE load_shedding > 0
    )
    GROUP BY grid_id, month, streak
)
SELECT grid_id, month, coalesce(episodes, 0) AS episode_count,
       avg_duration_hours, max_duration_hours, avg_peak_mw,
       coalesce(sum(days), 0)::INT AS shedding_days,
       coalesce(max(days), 0)::INT AS longest_streak_days
FROM (SELECT DISTINCT grid_id, date_trunc('month', datetime)::DATE AS month FROM reading_history)
LEFT JOIN episodes e USING (grid_id, month)
LEFT JOIN streaks USING (grid_id, month)
GROUP BY ALL
