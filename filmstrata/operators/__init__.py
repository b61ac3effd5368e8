"""Generic DataFrame operators, independent of the title and rating schemas.

Operators with a ``weight`` parameter accept pre-aggregated rows, where the named column holds a
frequency weight. The result is the same as if each row were repeated that many times.
"""
