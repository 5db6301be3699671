-- uses: current_holdings, sent_ledger_upsert, held_copies, bib_numbers
SELECT
    tenant_id,
    feed_number,
    'ADD' AS operation,
    if(last_operation IS NULL, 'never_sent', 'deleted_but_held') AS reason,
    last_sent_on
FROM current_holdings LEFT JOIN sent_ledger_upsert USING (tenant_id, feed_number)
WHERE last_operation IS DISTINCT FROM 'ADD'
  AND tenant_id IN (SELECT tenant_id FROM sent_ledger_upsert)
UNION ALL
SELECT tenant_id, feed_number, 'DELETE', 'not_held', last_sent_on
FROM sent_ledger_upsert
ANTI JOIN (FROM held_copies JOIN bib_numbers USING (bib_id)) USING (tenant_id, feed_number)
WHERE last_operation = 'ADD'
