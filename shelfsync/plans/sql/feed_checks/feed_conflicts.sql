-- uses: dated_feeds, active_numbers
WITH sent AS (FROM dated_feeds WHERE sent_until >= TIMESTAMP '2025-03-10'),
conflicts AS (
    SELECT tenant_id, feed_number, bool_or(added.bib_id = deleted.bib_id) AS same_bib
    FROM sent AS added JOIN sent AS deleted USING (tenant_id, feed_number)
    WHERE added.operation = 'ADD' AND deleted.operation = 'DELETE'
    GROUP BY ALL
)
SELECT tenant_id, feed_number, same_bib, if(count(item_id) > 0, 'ADD', 'DELETE') AS keep_operation
FROM conflicts LEFT JOIN active_numbers USING (tenant_id, feed_number)
GROUP BY ALL
