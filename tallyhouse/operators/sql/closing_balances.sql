SELECT entity_id, b.opening, (b.opening - spent)::DECIMAL(29, 4) AS closing
FROM balances b JOIN ${operators.entity_figures} USING (entity_id)
