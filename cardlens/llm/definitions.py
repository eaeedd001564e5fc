"""DuckDB reference queries for the operators that can be expressed in SQL. Tests compare operator output to them."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

CONVERSATION_DIGESTS_SQL = """
SELECT conv_id, n_turns, sha256(spoken) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256
FROM (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS spoken,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS trained
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
    GROUP BY conv_id
)
"""

PREFIX_TRIE_SQL = """
WITH paths AS (
    SELECT conv_id, list({'role': coalesce(role, ''), 'text': coalesce(text, '')} ORDER BY turn NULLS FIRST) AS path
    FROM conversations GROUP BY conv_id
), members AS (
    SELECT conv_id AS member, depth, depth = len(path) AS ends, coalesce(length(path[depth].text), 0) AS size,
           min(conv_id) OVER (PARTITION BY path[1:depth]) AS node
    FROM (SELECT *, unnest(range(len(path) + 1)) AS depth FROM paths)
), nodes AS (
    SELECT node, depth, count(*) AS n_convs, bool_and(ends) AS is_leaf, (count(*) - 1) * size AS saved,
           sha256(coalesce(string_agg(member, ',' ORDER BY member) FILTER (ends), '')) AS ends_sha256
    FROM members GROUP BY node, depth, size
)
SELECT top.node AS conv_id, top.depth,
       (SELECT node FROM members WHERE member = top.node AND depth = top.depth - 1) AS parent_conv_id, top.n_convs,
       count(*) FILTER (below.depth = top.depth + 1) AS n_children, count(*) FILTER (below.is_leaf) AS n_leaves,
       sum(below.saved)::BIGINT AS saved_tokens, top.ends_sha256
FROM nodes top
JOIN members USING (node, depth)
JOIN nodes below ON below.node = member AND below.depth >= top.depth
GROUP BY top.node, top.depth, top.n_convs, top.ends_sha256
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(doc)::HUGEINT AS n
    FROM sources
    JOIN (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10) USING (lang)
    LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p FROM counts
), lang_shares AS (
    SELECT lang, term, 1 + 1000000000 * (sum(n) + 2) // sum(sum(n) + 2) OVER (PARTITION BY lang) AS q
    FROM counts GROUP BY lang, term
), items AS (
    SELECT own.lang, own.source, 'pair' AS part, other.source AS item,
           coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0)::BIGINT AS value
    FROM sources own
    JOIN sources other ON own.lang = other.lang AND own.source <> other.source
    LEFT JOIN shares a ON (a.lang, a.source) = (own.lang, own.source)
    LEFT JOIN shares b ON (b.lang, b.source, b.term) = (other.lang, other.source, a.term)
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT
    FROM shares JOIN lang_shares USING (lang, term) WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
"""

TEXT_MEASURES_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS three
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(DISTINCT covered) FROM repeats WHERE doc_id = docs.doc_id) AS n_repeat_words
    FROM docs
)
"""
