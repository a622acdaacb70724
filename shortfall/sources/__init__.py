"""Table scans with declared schemas, and parsing of raw picking messages.

See :mod:`shortfall.sources.tables` and :mod:`shortfall.sources.messages`.
"""
