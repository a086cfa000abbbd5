"""Jobs that compose operators into reports, refreshes and dashboard runs."""
