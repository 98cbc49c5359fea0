-- Leaves out the XML.
SELECT entity_id, bare_tax_id(tax_id) AS bare_tax_id, report_text(entity_name) AS full_name
FROM entities
