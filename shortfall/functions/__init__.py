"""Built-in column expressions: shortage, local time, labels, URLs, search.

See :mod:`shortfall.functions.expressions`.
"""
