-- Every document's measurements, and the rules of the latest policy that it fails.
WITH parts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        regexp_replace(text, '[\x20\x09-\x0D]', '', 'g') AS characters,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(8) steps (step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(characters) AS word_chars,
        len(regexp_extract_all(characters, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(characters, '[^\pL\pM]')) AS n_non_letters,
        len(regexp_extract_all(characters, '\p{Lu}')) AS n_capitals,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^[ \t]*[-*•][ \t]')]) AS n_bullet_lines,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…) *$')]) AS n_ellipsis_lines
    FROM parts LEFT JOIN repeats USING (doc_id)
), checked AS (
    SELECT * FROM measured, LATERAL (VALUES
        (1, 'too_short', n_words < 20),
        (2, 'repeated_passages', 100 * n_repeat_words > 30 * n_words),
        (4, 'repeated_lines', 100 * n_dup_lines > 30 * n_lines),
        (8, 'many_symbols', 100 * n_symbols > 10 * n_words),
        (16, 'odd_word_length', word_chars NOT BETWEEN 2 * n_words AND 12 * n_words),
        (32, 'few_letters', 100 * n_non_letters > 40 * word_chars),
        (64, 'shouting', 100 * n_capitals > 50 * (word_chars - n_non_letters)),
        (128, 'bullet_list', 100 * n_bullet_lines > 90 * n_lines),
        (256, 'trailing_off', 100 * n_ellipsis_lines > 30 * n_lines)
    ) rules (flag, name, fails)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    bool_or(fails AND flag <= 2) AS base_failed, NOT bool_or(fails) AS kept,
    sum(flag * fails::INT)::BIGINT AS failures,
    coalesce(string_agg(name, ',' ORDER BY flag) FILTER (fails), '') AS reasons
FROM checked
GROUP BY ALL
