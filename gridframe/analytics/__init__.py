"""Market, asset and weather analytics as DataFrame transformations that process all areas at once.

Inputs must contain only the *current* revision of each row, except for arguments named `..._lines`. Those may
include every delivered revision: deduplicating them would not change the result, and skipping it avoids a shuffle.
"""
