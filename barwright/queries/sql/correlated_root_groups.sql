-- uses: root_correlations
WITH RECURSIVE links AS (
    SELECT unnest([root_a, root_b]) AS here, unnest([root_b, root_a]) AS there
    FROM root_correlations
    WHERE correlation >= 0.5
),
reachable (root, member) AS (
    SELECT DISTINCT root, root FROM clean_bars
    UNION
    SELECT root, there FROM reachable JOIN links ON here = member
)
SELECT
    root,
    min(member) AS group_root,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE here = root) AS n_links
FROM reachable
GROUP BY root
