-- uses: title_state_counts
SELECT
    tenant_id,
    count(*) FILTER (active_items > 0) AS active_titles,
    count(delete_reason) AS dropped_titles,
    dropped_titles / nullif(active_titles + dropped_titles, 0) AS dropped_share,
    dropped_titles >= 10 AND 10 * dropped_titles > active_titles + dropped_titles AS needs_review
FROM title_state_counts
GROUP BY tenant_id
