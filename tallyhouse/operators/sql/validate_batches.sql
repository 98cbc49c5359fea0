WITH first_faults AS (
    SELECT batch_id, fault, count(*) AS offenders
    FROM ${operators.violations}
    WHERE fault <= 9
    GROUP BY batch_id, fault
    QUALIFY fault = min(fault) OVER (PARTITION BY batch_id)
)
SELECT batch_id, fault IS NULL AS passed, fault, coalesce(offenders, 0) AS offender_count
FROM batches LEFT JOIN first_faults USING (batch_id)
WHERE staged
