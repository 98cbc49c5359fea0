-- Leaves out the XML.
SELECT entity_id, period, strftime(try_strptime(period, '%Y%m'), '%Y-%m-%d') AS date_from,
       strftime(last_day(try_strptime(period, '%Y%m')), '%Y-%m-%d') AS date_to, office_code
FROM ${operators.requested_filings} JOIN entities USING (entity_id)
