"""Structured Streaming jobs. State is stored in warehouse tables, so late-arriving rows are never dropped."""
