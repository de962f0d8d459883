"""Column expressions built from Spark's native functions.

Every helper returns a ``Column`` so that callers compose them inside one
``select`` and the whole derivation stays in whole-stage code generation.
"""

from rinkhouse.functions.core import (
    club_rank,
    clock_seconds,
    game_id_from_link,
    implied_probability,
    is_good_document,
    is_json_object,
    is_valid_json,
    non_empty,
    parse_body,
    season_from_game_id,
    slug,
)
from rinkhouse.functions.games import game_outcome, local_time
from rinkhouse.functions.plays import attacked_net_x, shot_distance, strength

__all__ = [
    "attacked_net_x",
    "club_rank",
    "clock_seconds",
    "game_id_from_link",
    "game_outcome",
    "implied_probability",
    "is_good_document",
    "is_json_object",
    "is_valid_json",
    "local_time",
    "non_empty",
    "parse_body",
    "season_from_game_id",
    "shot_distance",
    "slug",
    "strength",
]
