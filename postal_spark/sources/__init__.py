"""Sources: staged Parquet releases, text release folders, ZIP archives, published tables."""
from .published import read_published
from .staged import read_staged_release
from .tables import clean_table, read_table

__all__ = [
    "clean_table",
    "read_published",
    "read_staged_release",
    "read_table",
]
