-- Frequent item sets, grown one item at a time from the frequent smaller ones.
-- uses: silver_pickups
WITH RECURSIVE held AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY match_id, account_id) AS loadout, item_id
    FROM silver_pickups
    WHERE match_id IS NOT NULL AND account_id IS NOT NULL AND item_id IS NOT NULL
), items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS holders, max(loadout) OVER () AS loadouts
    FROM held
), sets AS (
    SELECT loadout, [item_id] AS item_set, holders, holders / loadouts AS by_chance, loadouts
    FROM items
    UNION ALL
    SELECT
        loadout,
        list_append(s.item_set, i.item_id),
        count(*) OVER (PARTITION BY s.item_set, i.item_id),
        s.by_chance * i.holders / i.loadouts,
        s.loadouts
    FROM sets s
    JOIN items i USING (loadout)
    WHERE i.item_id > s.item_set[-1] AND s.holders >= 5 AND s.holders * 200 >= s.loadouts
)
SELECT DISTINCT
    item_set,
    len(item_set)::INT AS set_size,
    holders AS loadout_count,
    holders / loadouts AS support,
    holders / loadouts / by_chance AS lift
FROM sets
WHERE len(item_set) >= 2 AND holders >= 5 AND holders * 200 >= loadouts
