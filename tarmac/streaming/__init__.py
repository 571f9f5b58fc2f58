"""The on-time jobs as Structured Streaming queries over a message topic."""
