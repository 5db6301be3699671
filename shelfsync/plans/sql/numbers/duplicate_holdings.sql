-- uses: held_copies, bib_sync_numbers, duplicate_bib_clusters
SELECT
    tenant_id,
    cluster_id,
    count(DISTINCT add_number) AS number_count,
    count(DISTINCT bib_id) AS bib_count,
    count(*) AS copy_count
FROM held_copies JOIN bib_sync_numbers USING (bib_id) JOIN duplicate_bib_clusters USING (bib_id)
WHERE add_number > 0
GROUP BY ALL
HAVING count(DISTINCT add_number) > 1
