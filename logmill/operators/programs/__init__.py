"""Example mapper and reducer programs for ``pipe_map_reduce``."""
