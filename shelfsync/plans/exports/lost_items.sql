-- An example of a replacement query for all libraries: their lost, missing and withdrawn copies,
-- the most recently changed first. It runs once, and tenant_id decides whose file gets a row.
SELECT branch.parent_org_id AS tenant_id, item.item_id, item.bib_id
FROM item_records AS item
JOIN organizations AS branch ON branch.org_id = item.branch_id
WHERE item.item_status IN (7, 10, 11)
ORDER BY item.record_status_at DESC NULLS LAST, item.item_id
