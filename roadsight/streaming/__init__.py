"""Structured Streaming jobs over the frame message log: parsing into the
frames table, the live monitor with per-camera state, congestion alerts and
sliding-window counts. They reuse the batch expressions; only the
previous-frame lookup becomes keyed state."""
