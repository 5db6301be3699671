-- An example of a replacement query: a library's copies whose record changed in the period.
SELECT item.item_id, item.bib_id, status.item_status_name, bib.title
FROM item_records AS item
JOIN organizations AS branch ON branch.org_id = item.branch_id
LEFT JOIN item_statuses AS status ON status.item_status = item.item_status
LEFT JOIN bibs AS bib ON bib.bib_id = item.bib_id
WHERE branch.parent_org_id = :tenant_id
  AND item.record_status_at >= :since
