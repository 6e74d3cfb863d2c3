"""Structured Streaming jobs over crash rows arriving as files: current-state tables,
running totals and the continuous ten-analysis report, with a command-line entry (``jobs``)."""
