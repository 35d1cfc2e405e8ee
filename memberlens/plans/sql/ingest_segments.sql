-- Segment rows with a user and a label, flagged when the label is on the feed's list.
SELECT dt, user_id, user_cluster, user_cluster IN ('1_LIGHT', '2_MIDDLE', '3_DEMOTE_HEAVY', '4_HEAVY', '9_UNKNOWN') AS label_known, ingest_date
FROM segment_daily WHERE user_id IS NOT NULL AND user_cluster IS NOT NULL
