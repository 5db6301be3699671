-- An example of a faulty replacement query, for rehearsing a failure: items have no shelf_mark.
SELECT item.item_id, item.shelf_mark
FROM item_records AS item
JOIN organizations AS branch ON branch.org_id = item.branch_id
WHERE branch.parent_org_id = :tenant_id
