-- Groups of accounts, from the transitive closure of shared nicknames.
WITH RECURSIVE held AS (
    SELECT DISTINCT account_id, nullif(nickname, '') AS nickname
    FROM (SELECT * FROM profile_snapshots UNION ALL SELECT * FROM profile_updates)
    WHERE account_id IS NOT NULL
), reachable (account_id, other) AS (
    SELECT account_id, account_id FROM held
    UNION
    SELECT r.account_id, theirs.account_id
    FROM reachable r
    JOIN held own ON own.account_id = r.other
    JOIN held theirs ON theirs.nickname = own.nickname
)
SELECT account_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reachable
GROUP BY account_id
