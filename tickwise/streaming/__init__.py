"""Structured Streaming: the tick topic as a stream, per-symbol indicator
state, stateless forecasting, running summaries, and sinks with checkpoints."""
