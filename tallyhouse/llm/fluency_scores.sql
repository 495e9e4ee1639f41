-- Trigram stupid-backoff scores, with each document's own n-grams taken out of the counts.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
ngrams AS (
    SELECT *, lag(word) OVER in_text AS previous, lag(word, 2) OVER in_text AS earliest
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
counts AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS total,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS unigram,
        if(place < 2, 0, count(*) OVER (PARTITION BY word, previous)
            - count(*) OVER (PARTITION BY word, previous, doc_id)) AS bigram,
        if(place < 3, 0, count(*) OVER (PARTITION BY word, previous, earliest)
            - count(*) OVER (PARTITION BY word, previous, earliest, doc_id)) AS trigram
    FROM ngrams
),
scores AS (
    SELECT doc_id, unigram,
        least(place, 3) - sign(unigram) - sign(bigram) - sign(trigram) AS backoffs,
        CASE
            WHEN trigram > 0 THEN trigram / lag(bigram) OVER in_text
            WHEN bigram > 0 THEN bigram / lag(unigram) OVER in_text
            ELSE greatest(unigram, 1) / greatest(total, 1)
        END AS ratio
    FROM counts
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
    count(ratio) AS n_words,
    coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    count(*) FILTER (unigram = 0) AS n_unseen,
    coalesce(sum(log10(ratio) + backoffs * log10(0.4::DOUBLE)), 0) AS log10_score,
    power(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM texts LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
