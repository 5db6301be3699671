WITH parts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), windows AS (
    SELECT
        doc_id,
        unnest(range(len(words))) AS start,
        unnest(words) AS first_word,
        unnest(words[2:]) AS second_word,
        unnest(words[3:]) AS third_word
    FROM parts
), repeated AS (
    SELECT doc_id, start
    FROM windows
    WHERE third_word IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, first_word, second_word, third_word) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM repeated, range(3) AS steps (step)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(whole, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words,
    len([word FOR word IN words IF NOT regexp_matches(word, '\pL')]) AS n_letterless_words,
    len(lines) AS n_lines,
    len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦][\s\v]')]) AS n_bullet_lines,
    len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipsis_lines
FROM parts LEFT JOIN covered USING (doc_id)
