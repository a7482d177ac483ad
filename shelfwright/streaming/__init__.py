"""Run the incremental jobs in ``shelfwright.upkeep`` with Structured Streaming."""
