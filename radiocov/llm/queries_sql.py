"""DuckDB SQL reference queries that independently verify :mod:`radiocov.llm.queries`."""

EXACT_COPIES = """
    WITH folded AS (
        SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents)
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           row_number() OVER (PARTITION BY text ORDER BY doc_id DESC) = 1 AS kept,
           sha256(text) AS text_sha256
    FROM folded WINDOW equal AS (PARTITION BY text)"""

PHRASE_COLLOCATIONS = r"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang,
               regexp_extract_all(unnest(regexp_split_to_array(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
        FROM documents),
    totals AS (SELECT lang, sum(len(words)) AS n FROM pieces GROUP BY lang),
    counts AS (
        SELECT lang, part AS words, count(*) AS f
        FROM (SELECT lang,
                     unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)])
                         AS part
              FROM (SELECT *, unnest(range(1, 6)) AS size FROM pieces))
        GROUP BY ALL HAVING f >= 100),
    cuts AS (SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM counts),
    scored AS (
        SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
               n::BIGINT AS n, (1000 * a::HUGEINT * n // (l::HUGEINT * r))::BIGINT AS score
        FROM cuts
        JOIN totals USING (lang)
        JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
        JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
           phrase, a, l, r, n, score
    FROM scored
    WHERE NOT EXISTS (
        FROM scored AS longer
        WHERE longer.lang = scored.lang AND longer.phrase != scored.phrase AND longer.a >= scored.a
          AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' '))
    QUALIFY rank <= 2000"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
               nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
        FROM pages)
    SELECT page_id, strlen(payload) AS payload_bytes,
           array_to_string([
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i : i + 4])::INT + 1]
               FOR i IN range(1, 160, 5)], '') AS payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM payloads"""
