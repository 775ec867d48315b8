SELECT *
FROM session_reviews
WHERE is_cheater IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, session_id ORDER BY reviewed_at DESC, review_id DESC) = 1
