-- Direct children and all agents whose parent walk reaches each agent (brute force).
WITH RECURSIVE walk(start, cur, depth, path) AS (
    SELECT id, id, 0, [id] FROM agents
    UNION ALL
    SELECT w.start, a.parent_id, w.depth + 1, list_append(w.path, a.parent_id)
    FROM walk w
    JOIN agents a ON a.id = w.cur
    JOIN agents p ON p.id = a.parent_id
    WHERE NOT list_contains(w.path, a.parent_id)
),
below AS (SELECT cur AS id, count(*) FILTER (WHERE start <> cur) AS descendants FROM walk GROUP BY cur),
kids AS (SELECT parent_id AS id, count(*) AS children FROM agents WHERE parent_id IS NOT NULL AND parent_id <> id GROUP BY parent_id)
SELECT a.id, coalesce(k.children, 0) AS children, coalesce(b.descendants, 0) AS descendants
FROM agents a LEFT JOIN kids k ON k.id = a.id LEFT JOIN below b ON b.id = a.id
