-- The records in the feedback log.
SELECT * EXCLUDE (received_at) FROM {{reply_records log=feedback_batches}}
