"""Encoding and scoring of haul cycles that arrive as a stream."""
