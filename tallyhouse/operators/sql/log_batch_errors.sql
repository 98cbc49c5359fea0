-- Leaves out the event's id and wording.
SELECT batch_id, fault, received_at AS logged_at, user_name, host_name, detail
FROM ${operators.violations} JOIN batches USING (batch_id)
WHERE staged AND fault <= 9
QUALIFY fault = min(fault) OVER (PARTITION BY batch_id)
