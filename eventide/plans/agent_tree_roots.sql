-- Brute-force walk of parent links from every agent: where it stops, how far, and why.
WITH RECURSIVE walk(start, cur, depth, path) AS (
    SELECT id, id, 0, [id] FROM agents
    UNION ALL
    SELECT w.start, a.parent_id, w.depth + 1, list_append(w.path, a.parent_id)
    FROM walk w
    JOIN agents a ON a.id = w.cur
    JOIN agents p ON p.id = a.parent_id
    WHERE NOT list_contains(w.path, a.parent_id)
),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start),
fin AS (
    SELECT l.start, l.cur, l.depth, a.parent_id,
           EXISTS (SELECT 1 FROM agents p WHERE p.id = a.parent_id) AS parent_exists
    FROM last l JOIN agents a ON a.id = l.cur
)
SELECT start AS id,
       CASE WHEN parent_id IS NULL AND depth = 0 THEN 'root' WHEN parent_id IS NULL THEN 'ok'
            WHEN NOT parent_exists THEN 'dangling' ELSE 'cycle' END AS status,
       CASE WHEN parent_id IS NULL OR NOT parent_exists THEN cur END AS root_id,
       CASE WHEN parent_id IS NULL OR NOT parent_exists THEN depth END::INTEGER AS depth
FROM fin
