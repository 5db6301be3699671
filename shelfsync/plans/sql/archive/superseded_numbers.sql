-- uses: sent_ledger_upsert, current_holdings, held_copies, bib_numbers, bib_sync_numbers
WITH shown AS (FROM sent_ledger_upsert WHERE last_operation = 'ADD'),
stale AS (
    SELECT tenant_id, feed_number, last_sent_on, '(OCoLC)' || min(add_number) AS successor
    FROM shown
    JOIN bib_numbers USING (feed_number)
    JOIN held_copies USING (tenant_id, bib_id)
    JOIN bib_sync_numbers USING (bib_id)
    ANTI JOIN current_holdings USING (tenant_id, feed_number)
    GROUP BY ALL
)
SELECT stale.*, shown.tenant_id IS NOT NULL AS is_shown_twice
FROM stale LEFT JOIN shown ON shown.tenant_id = stale.tenant_id AND shown.feed_number = successor
