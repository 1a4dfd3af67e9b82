"""Dry runs of individual standardization steps, for inspecting a rule's effect on real data before changing it."""
