-- The category of each picked-up item.
SELECT DISTINCT
    action_id,
    detail.item_id AS item_id,
    if(list_name IN ('Weapon', 'Healing', 'Armor'), list_name, 'Ammo') AS category,
    list_name IS NOT NULL AS is_listed
FROM match_actions
LEFT JOIN item_lists ON item_lists.item_id = detail.item_id
WHERE event_type = 'LogItemPickup'
