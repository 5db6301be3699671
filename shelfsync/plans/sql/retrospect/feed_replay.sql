-- uses: placed_items, add_numbers, bib_numbers, parsed_lines
WITH runs AS (
    SELECT night::DATE AS run_date, night + INTERVAL 3 HOUR AS run_at, night - INTERVAL 2 DAY AS since
    FROM generate_series(DATE '2025-02-12', DATE '2025-03-11', INTERVAL 1 DAY) AS nights (night)
), deleted AS (
    SELECT record_status FROM record_statuses
    WHERE lower(rtrim(record_status_name, ' ')) = 'deleted'
), statuses AS (
    SELECT run_date, item_id, first(old_item_status ORDER BY changed_at, history_id) AS status_then
    FROM runs JOIN item_history ON changed_at > run_at AND old_item_status IS NOT NULL
    GROUP BY ALL
), recoveries AS (
    SELECT DISTINCT run_date, item_id, true AS came_back
    FROM runs JOIN item_history ON changed_at >= since AND loaded_at <= run_at
    WHERE old_item_status IN (7, 10, 11)
), items_then AS (
    SELECT
        run_date, since, tenant_id, bib_id, is_ill, first_available_at, record_status_at, came_back,
        coalesce(status_then, item_status) AS status,
        coalesce(status IN (7, 8, 9, 10, 11, 16, 20, 21), false) AS is_terminal,
        if(record_status = (FROM deleted) AND record_status_at > run_at, 1, record_status) AS record,
        min(first_available_at) OVER (PARTITION BY run_date, tenant_id, bib_id) AS first_copy_at
    FROM runs
    JOIN placed_items ON (first_available_at > run_at) IS NOT TRUE
    LEFT JOIN statuses USING (run_date, item_id)
    LEFT JOIN recoveries USING (run_date, item_id)
), dropped AS (
    SELECT run_date, tenant_id, bib_id
    FROM items_then
    GROUP BY ALL
    HAVING bool_or(NOT is_terminal AND record <> (FROM deleted)) IS NOT TRUE
       AND (bool_and(is_terminal) OR bool_or(record = (FROM deleted) AND record_status_at >= since))
), feeds AS (
    SELECT run_date, tenant_id, 'ADD' AS operation, feed_number
    FROM items_then JOIN add_numbers USING (bib_id)
    WHERE NOT is_ill AND record = 1 AND (
        first_available_at = first_copy_at AND first_copy_at >= since
        OR came_back AND status BETWEEN 1 AND 6
    )
    UNION
    SELECT run_date, tenant_id, 'DELETE', feed_number FROM dropped JOIN bib_numbers USING (bib_id)
), sent AS (
    SELECT DISTINCT run_date, tenant_id, operation, feed_number, true AS found FROM parsed_lines
)
SELECT feeds.*, found IS NOT NULL AS was_sent
FROM feeds LEFT JOIN sent USING (run_date, tenant_id, operation, feed_number)
