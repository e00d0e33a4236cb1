SELECT *, 'stored' AS origin FROM reading_history
UNION ALL
SELECT *, 'inserted' FROM $silver_clean ANTI JOIN reading_history USING (grid_id, datetime)
