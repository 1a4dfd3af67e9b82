"""Generic DataFrame operators, independent of the card, user and transaction domain.

All operators assume that keys may be heavily skewed and never send all rows of a hot key to a single task.
"""
