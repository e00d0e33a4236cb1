SELECT * EXCLUDE (seq, batch_id, received_at, time_text, is_junk, is_usable, is_valid)
FROM $first_arrivals
