"""Jobs that manage the winner queue, alert outbox and alert history."""
