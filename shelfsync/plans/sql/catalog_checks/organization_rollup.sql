WITH RECURSIVE climb AS (
    SELECT org_id, org_id AS ancestor_id, parent_org_id AS next_id, [org_id] AS visited
    FROM organizations
    UNION ALL
    SELECT climb.org_id, parent.org_id, parent.parent_org_id, list_append(visited, parent.org_id)
    FROM climb JOIN organizations AS parent ON parent.org_id = next_id
    WHERE NOT list_contains(visited, parent.org_id)
),
tops AS (
    FROM climb WHERE next_id IS NULL OR next_id NOT IN (SELECT org_id FROM organizations)
)
SELECT
    org_id,
    tops.ancestor_id AS root_org_id,
    (len(tops.visited) - 1)::INTEGER AS depth,
    (SELECT count(*) FROM climb WHERE climb.ancestor_id = org.org_id) AS subtree_orgs,
    (
        SELECT count(*) FROM climb JOIN item_records ON branch_id = climb.org_id
        WHERE climb.ancestor_id = org.org_id
    ) AS subtree_items,
    (
        SELECT count(*) FROM organizations AS child JOIN item_records ON branch_id = child.org_id
        WHERE child.parent_org_id = org.org_id
    ) AS direct_items
FROM organizations AS org LEFT JOIN tops USING (org_id)
