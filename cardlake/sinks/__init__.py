"""Idempotent writers. Each can be rerun after a success or an interruption without losing or duplicating rows."""
