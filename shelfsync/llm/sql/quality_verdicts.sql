-- uses: text_measures
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    fails[1] OR fails[2] AS base_failed,
    NOT list_contains(fails, true) AS kept,
    list_sum([fails[bit + 1]::BIGINT << bit FOR bit IN range(len(fails))])::BIGINT AS failures,
    coalesce(array_to_string(list_where(names, fails), ','), '') AS rejected_by,
    2 AS policy_version
FROM (
    SELECT
        *,
        [
            n_words < 50,
            100 * n_repeat_words > 50 * n_words,
            100 * n_dup_lines > 30 * n_lines,
            100 * n_symbols > 10 * n_words,
            word_chars < 3 * n_words,
            word_chars > 12 * n_words,
            100 * n_letterless_words > 20 * n_words,
            100 * n_bullet_lines > 90 * n_lines,
            100 * n_ellipsis_lines > 30 * n_lines
        ] AS fails,
        [
            'too_short', 'repeated_phrases', 'repeated_lines', 'many_symbols', 'short_words',
            'long_words', 'few_letters', 'bullet_list', 'cut_off_lines'
        ] AS names
    FROM text_measures
)
