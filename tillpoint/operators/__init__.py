"""Relational operators built from DataFrame calls."""

from tillpoint.operators.components import connected_components, linked_groups
from tillpoint.operators.mutations import add_column, check_length, retype, update
from tillpoint.operators.ntile import global_ntile
from tillpoint.operators.profile import profile_columns
from tillpoint.operators.relational import (
    DEFAULT_BROADCAST_ROWS,
    lookup_join,
    share_of_total,
    top_k,
    top_per_group,
    with_total,
)
from tillpoint.operators.tiles import global_ntiles

__all__ = [
    "DEFAULT_BROADCAST_ROWS",
    "add_column",
    "check_length",
    "connected_components",
    "global_ntile",
    "global_ntiles",
    "linked_groups",
    "lookup_join",
    "profile_columns",
    "retype",
    "share_of_total",
    "top_k",
    "top_per_group",
    "update",
    "with_total",
]
