"""Graph algorithms over DataFrames of edges with the columns ``src`` and ``dst``."""
