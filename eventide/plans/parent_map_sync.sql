-- Key-value entries mirroring each agent's parent: agent:tree:<id> -> parent id.
SELECT 'agent:tree:' || id AS kv_key, parent_id AS kv_value FROM agents WHERE parent_id IS NOT NULL
