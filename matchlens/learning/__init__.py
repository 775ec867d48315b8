"""Models trained on session data and moderator verdicts."""
