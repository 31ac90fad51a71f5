"""Structured Streaming: windowed metrics under a watermark, stream alerts, and replay-safe writers."""
