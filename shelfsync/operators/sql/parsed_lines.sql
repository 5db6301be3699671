-- Every archive row with its number, which is null if the row is damaged.
SELECT
    *,
    CASE WHEN operation IN ('ADD', 'DELETE') AND regexp_full_match(feed_line, ',\(OCoLC\)-?[0-9]+')
        THEN '(OCoLC)' || try_cast(feed_line[9:] AS BIGINT)
    END AS feed_number
FROM feed_archive
