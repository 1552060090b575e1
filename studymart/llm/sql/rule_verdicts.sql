WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS triple
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS words_covered FROM repeated, range(3) steps(step) GROUP BY doc_id
), stop_words AS (
    SELECT doc_id, count(*) AS stop_words_found FROM placed
    WHERE lower(word) IN regexp_extract_all('
        als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
        a and are as at be by for from have in is it of on that the this to was with
        al con de del el en es la las lo los no para por que se su un una y
        au avec dans de des du en est et la le les par pas pour que qui sur un une', '\S+')
    GROUP BY doc_id
), counted AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(words_covered, 0) AS n_repeat_words,
        coalesce(stop_words_found, 0) AS n_stop_words,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(lines) AS n_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^ *[-*•] ')]) AS n_bullet_lines,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipsis_lines
    FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN stop_words USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN n_repeat_words > 0.5 * n_words THEN 'repetitive' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'word_length' END,
        CASE WHEN n_symbols > 0.1 * n_words THEN 'symbols' END,
        CASE WHEN n_stop_words < 0.06 * n_words THEN 'few_stop_words' END,
        CASE WHEN n_capitals > 0.3 * word_chars THEN 'shouting' END,
        CASE WHEN n_dup_lines > 0.5 * n_lines THEN 'repeated_lines' END,
        CASE WHEN n_bullet_lines > 0.9 * n_lines THEN 'bullet_lines' END,
        CASE WHEN n_ellipsis_lines > 0.3 * n_lines THEN 'ellipsis_lines' END) AS reasons
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, reasons = '' AS kept, reasons
FROM judged
