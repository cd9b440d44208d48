"""Readers and writers at the edges: payloads, topic messages, staging, detail tables, marts."""
