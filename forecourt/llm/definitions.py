"""Brute-force DuckDB SQL reference implementations of two corpus jobs, used by the tests to verify job output."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), []) AS words
    FROM documents
), sets AS (
    SELECT doc_id, CASE WHEN len(words) = 0 THEN [] ELSE list_distinct(
        [array_to_string(words[at_word:at_word + 3], ' ') FOR at_word IN range(1, greatest(len(words) - 2, 2))]
    ) END AS shingles
    FROM worded
), members AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reachable(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON links.doc_id = reachable.other_id
)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(other_id) AS component_id, doc_id = component_id AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id
"""

# Reads from a table named turns. Only valid for roles without markers or newlines.
CHAT_AUDIT_SQL = r"""
WITH filled AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM turns
), ordered AS (
    SELECT *, row_number() OVER in_order AS place, role = lag(role) OVER in_order AS is_merged
    FROM filled
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
    sum(if(role = 'assistant', length(text), 0))::BIGINT AS loss_chars,
    sha256(string_agg(if(role = 'assistant', text, ''), '' ORDER BY place)) AS loss_sha256,
    sum(
        length(text) + len(regexp_extract_all(text, '<\\*\|'))
        + length(if(is_merged, '<|im_sep|>', '<|im_start|>' || role || chr(10) || '<|im_end|>' || chr(10)))
    )::BIGINT AS formatted_chars
FROM ordered
GROUP BY conv_id
"""
