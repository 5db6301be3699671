WITH checks (table_name, column_name) AS (
    VALUES
        ('item_records', 'bib_id'),
        ('item_records', 'branch_id'),
        ('item_records', 'item_status'),
        ('item_records', 'record_status'),
        ('item_history', 'item_id'),
        ('item_history', 'old_item_status'),
        ('control_numbers', 'bib_id'),
        ('organizations', 'parent_org_id')
),
cells (table_name, column_name, value, is_known) AS (
    SELECT 'item_records', 'bib_id', bib_id, bib_id IN (SELECT bib_id FROM bibs)
    FROM item_records
    UNION ALL
    SELECT 'item_records', 'branch_id', branch_id, branch_id IN (SELECT org_id FROM organizations)
    FROM item_records
    UNION ALL
    SELECT 'item_records', 'item_status', item_status,
        item_status IN (SELECT item_status FROM item_statuses)
    FROM item_records
    UNION ALL
    SELECT 'item_records', 'record_status', record_status,
        record_status IN (SELECT record_status FROM record_statuses)
    FROM item_records
    UNION ALL
    SELECT 'item_history', 'item_id', item_id, item_id IN (SELECT item_id FROM item_records)
    FROM item_history
    UNION ALL
    SELECT 'item_history', 'old_item_status', old_item_status,
        old_item_status IN (SELECT item_status FROM item_statuses)
    FROM item_history
    UNION ALL
    SELECT 'control_numbers', 'bib_id', bib_id, bib_id IN (SELECT bib_id FROM bibs)
    FROM control_numbers
    UNION ALL
    SELECT 'organizations', 'parent_org_id', parent_org_id,
        parent_org_id IN (SELECT org_id FROM organizations)
    FROM organizations
)
SELECT
    table_name,
    column_name,
    count(cells.table_name) AS total_rows,
    count(cells.table_name) - count(value) AS null_rows,
    count(value) FILTER (NOT is_known) AS dangling_rows,
    count(DISTINCT value) FILTER (NOT is_known) AS dangling_values,
    min(value) FILTER (NOT is_known) AS smallest_dangling
FROM checks LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
