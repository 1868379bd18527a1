"""DataFrame transformations that use the column names defined in ``quartercast.columns``."""
