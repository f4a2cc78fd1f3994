"""Readers: the typed play log, raw play lines and listener profiles."""
from .tables import (
    LISTEN_COLUMNS,
    PLAY_COLUMNS,
    read_listen_lines,
    read_listens,
    read_profiles,
)

__all__ = [
    "LISTEN_COLUMNS",
    "PLAY_COLUMNS",
    "read_listen_lines",
    "read_listens",
    "read_profiles",
]
