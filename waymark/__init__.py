"""waymark: turn repeated exports of saved map places into one clean table.

Every job is a function from DataFrames to a DataFrame; reading and writing
happen only at the edges (``waymark.tables`` and ``waymark.plans``).
"""

__all__ = ["schemas", "tables"]
