WITH placed AS (
    SELECT *, count(*) OVER payee AS group_size,
           row_number() OVER (PARTITION BY entity_id, receiver_code, currency ORDER BY amount) AS place
    FROM ${operators.ledger}
    WHERE amount > 0
    WINDOW payee AS (PARTITION BY entity_id, receiver_code, currency)
)
SELECT line_id, entity_id, receiver_code, currency, amount,
       max(if(place = ceil(group_size / 2), amount, NULL))
           OVER (PARTITION BY entity_id, receiver_code, currency) AS median_amount,
       group_size
FROM placed
WHERE group_size >= 8
QUALIFY amount > 10 * median_amount
