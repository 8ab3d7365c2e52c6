-- The dates on which each account took part in a Silver fact.
-- uses: appearances
SELECT DISTINCT account_id, happened::DATE AS activity_date
FROM appearances
WHERE stage = 'bronze' AND is_first_of_id AND happened IS NOT NULL
