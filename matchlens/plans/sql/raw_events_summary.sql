SELECT count(*) AS total_events,
       count(DISTINCT player_id) AS unique_players,
       count(DISTINCT match_id) AS unique_matches,
       min(event_time)::DATE AS earliest_event,
       max(event_time)::DATE AS latest_event
FROM raw_events
