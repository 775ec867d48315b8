-- Expects a relation named source_changes.
WITH effective AS (
    SELECT *, CASE WHEN NOT is_deleted THEN [nickname, home_region, rank_tier, device_id] END AS profile
    FROM source_changes
    QUALIFY row_number() OVER (PARTITION BY player_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT *
    FROM effective
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY player_id ORDER BY changed_at)
)
SELECT player_id,
       (count(profile) OVER w)::INT AS version_no,
       change_id, nickname, home_region, rank_tier, device_id,
       changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to,
       valid_to IS NULL AS is_current
FROM turns
WINDOW w AS (PARTITION BY player_id ORDER BY changed_at)
QUALIFY NOT is_deleted
