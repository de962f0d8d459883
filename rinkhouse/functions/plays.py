"""Derived play columns: on-ice strength and shot distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOT_TYPES = ["shot-on-goal", "goal", "missed-shot"]


def strength(situation_code: Column, owner_team_id: Column, home_team_id: Column) -> Column:
    """``EV``, ``PP`` or ``SH`` from the event owner's side of the situation code.

    The second character of the code counts the away skaters, the third the home
    skaters; the outer two tell whether a goalie is in net and don't matter.  The
    code must have four characters and the owner must be known.  Any owner other than the home id counts as away.
    """
    away = F.substring(situation_code, 2, 1).try_cast("int")
    home = F.substring(situation_code, 3, 1).try_cast("int")
    owner_is_home = owner_team_id == home_team_id
    attacking = F.when(owner_is_home, home).otherwise(away)
    defending = F.when(owner_is_home, away).otherwise(home)
    valid = (F.length(situation_code) == 4) & owner_team_id.isNotNull() & away.isNotNull() & home.isNotNull()
    label = (
        F.when(attacking == defending, F.lit("EV"))
        .when(attacking > defending, F.lit("PP"))
        .otherwise(F.lit("SH"))
    )
    return F.when(valid, label)


def attacked_net_x(home_defending_side: Column, owner_team_id: Column, home_team_id: Column) -> Column:
    """x of the net the owner attacks: +89 when (owner is home) equals (home defends left)."""
    same = (owner_team_id == home_team_id) == (home_defending_side == "left")
    return F.when(home_defending_side.isNotNull() & owner_team_id.isNotNull(),
                  F.when(same, F.lit(89)).otherwise(F.lit(-89)))


def shot_distance(event_type: Column, zone: Column, x: Column, y: Column,
                  home_defending_side: Column, owner_team_id: Column, home_team_id: Column) -> Column:
    """Whole feet from an offensive-zone shot or goal to the net its team attacks."""
    net = attacked_net_x(home_defending_side, owner_team_id, home_team_id)
    feet = F.round(F.sqrt(F.pow(x - net, 2) + F.pow(y, 2))).try_cast("smallint")
    return F.when(event_type.isin(*SHOT_TYPES) & (zone == "O") & x.isNotNull() & y.isNotNull(), feet)
