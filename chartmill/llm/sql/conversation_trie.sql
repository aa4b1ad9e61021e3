WITH turns AS (
    SELECT conv_id, turn, strlen(coalesce(text, '')) AS n_bytes,
           sha256(sha256(coalesce(role, '')) || coalesce(text, '')) AS digest
    FROM conversations
), paths AS (
    SELECT conv_id, list(digest ORDER BY turn NULLS FIRST, digest) AS path,
           list(n_bytes ORDER BY turn NULLS FIRST, digest) AS sizes
    FROM turns GROUP BY conv_id
), nodes AS (
    SELECT path[:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
           coalesce(max(sizes[depth]), 0) AS n_bytes, max(len(path)) = depth AS is_leaf,
           count(DISTINCT path[depth + 1]) AS n_children,
           string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (len(path) = depth) AS ends
    FROM (SELECT *, unnest(range(len(path) + 1)) AS depth FROM paths)
    GROUP BY prefix, depth
), subtrees AS (
    SELECT prefix[:top] AS prefix, count_if(is_leaf)::BIGINT AS n_leaves,
           sum((n_convs - 1) * n_bytes)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM nodes)
    GROUP BY 1
)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, node.n_children,
       n_leaves, saved_tokens, sha256(coalesce(node.ends, '')) AS ends_sha256
FROM nodes node
JOIN subtrees USING (prefix)
LEFT JOIN nodes parent
    ON parent.depth = node.depth - 1 AND parent.prefix = node.prefix[:node.depth - 1]
