"""Jobs that follow a feed. Each is exact whatever the batch boundaries, arrival order and restarts."""
