"""The feeds' current-state rules run continuously with Structured Streaming."""
