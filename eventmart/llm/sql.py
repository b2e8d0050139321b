"""Plain DuckDB SQL for the queries whose whole result it can state. The tests compare the two."""

_LOWER_CASED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_COPIES = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWER_CASED}) AS text_sha256 FROM documents)
WINDOW equal AS (PARTITION BY text_sha256)
"""
