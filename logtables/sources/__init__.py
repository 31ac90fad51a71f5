"""Readers: the message topic (batch or stream), the document history and the stored tables."""
