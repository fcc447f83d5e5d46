-- The requests in the request log.
SELECT run_id, batch_idx, dates, sku, user_id FROM {{reply_records log=request_batches}}
