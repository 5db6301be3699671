-- uses: title_state_counts
SELECT tenant_id, bib_id FROM title_state_counts WHERE delete_reason IS NOT NULL
