-- The reading history with NaN and infinite measures as null.
SELECT grid_id, datetime,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (grid_id, datetime, remarks)))
            THEN COLUMNS(* EXCLUDE (grid_id, datetime, remarks)) END,
       remarks
FROM reading_history
