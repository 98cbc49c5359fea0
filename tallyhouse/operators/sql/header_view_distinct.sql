SELECT DISTINCT * EXCLUDE (seler_reason, bank_type, corr_reason, corr_no, corr_period)
FROM ${operators.header_view}
