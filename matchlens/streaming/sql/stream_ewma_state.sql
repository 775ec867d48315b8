WITH folded AS (
    SELECT player_id,
           count(*) AS readings,
           list_reduce(
               list({'ewma': accuracy, 'leaps': 0::BIGINT} ORDER BY event_received, event_time NULLS LAST, accuracy),
               lambda state, shot: {'ewma': 0.2 * shot.ewma + 0.8 * state.ewma,
                                    'leaps': state.leaps + (shot.ewma - state.ewma > 0.300000001)::INT}) AS state,
           max(event_received) AS last_received
    FROM raw_events
    WHERE player_id IS NOT NULL AND accuracy IS NOT NULL
    GROUP BY 1
)
SELECT player_id, readings, state.leaps AS leaps, state.ewma AS ewma, last_received FROM folded
