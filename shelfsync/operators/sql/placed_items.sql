-- The items that have a bib and a tenant.
SELECT item.*, branch.parent_org_id AS tenant_id
FROM item_records AS item
JOIN organizations AS branch ON branch.org_id = item.branch_id
WHERE branch.parent_org_id IS NOT NULL AND item.bib_id IS NOT NULL
