"""Readers and writers: the frame message log, stored frames, dimension
tables, telemetry logs, and report sinks."""
