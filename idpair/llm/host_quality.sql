WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           nullif(regexp_extract(lower(trim(source)),
               '^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)', 1), '') AS host
    FROM documents
), words AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row, place, string_agg(word, ' ') OVER five AS phrase FROM words
    WINDOW five AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
), repeats AS (
    SELECT row, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row, phrase) > 1), range(5) steps(step)
    GROUP BY row
), counts AS (
    SELECT doc_id, host, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([n FOR n IN range(1, len(words)) IF words[n] = words[n + 1]]) AS n_stutters,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (row)
), judged AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR 10 * n_symbols > n_words OR 2 * n_dup_lines > n_lines
               OR 100 * n_stutters > 40 * n_words AS failed
    FROM counts
), hosts AS (
    SELECT host, count(*) AS size, count(*) FILTER (failed) AS failures
    FROM judged WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT avg(failures / size) AS mean, avg(1 / size) AS chance,
           (var_pop(failures / size) / nullif(mean * (1 - mean), 0) - chance)
               / nullif(1 - chance, 0) AS correlation,
           if(correlation > 0, least(greatest(1 / correlation - 1, 2), 200), 200) AS weight
    FROM hosts
), rates AS (
    SELECT host, (failures + mean * weight) / (size + weight) AS rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND coalesce(rate <= 0.6, true) AS kept,
       host, rate AS host_failure_rate, coalesce(rate > 0.6, false) AS host_rejected
FROM judged LEFT JOIN rates USING (host)
