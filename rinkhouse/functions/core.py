"""Small shared column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkhouse.schemas import CLUB_ORDER


def is_valid_json(body: Column) -> Column:
    """Whether a text is one JSON value and nothing else.

    Spark's JSON functions stop after the first value and take single quotes.  As the first
    of two array elements the text must end where its value ends; a text with a single quote,
    mostly in a name, is parsed by the strict variant parser too.
    """
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2, F.lit(False))
    return alone & (~F.contains(body, F.lit("'")) | F.try_parse_json(body).isNotNull())


def is_json_object(body: Column) -> Column:
    """Whether a text is a JSON object and nothing else; null for null."""
    return body.rlike(r"^[ \t\r\n]*\{") & is_valid_json(body)


def is_good_document(status: Column | str = "status", payload: Column | str = "payload") -> Column:
    """A response a load may use: HTTP 200 and a body that is a JSON object."""
    status = F.col(status) if isinstance(status, str) else status
    payload = F.col(payload) if isinstance(payload, str) else payload
    return (status == 200) & is_json_object(payload)


def parse_body(schema: T.StructType | str, payload: str = "payload") -> Column:
    """A body parsed with a declared schema; null unless it is a JSON object and nothing else.

    The body is parsed as a field of an object that goes on after it, so one pass both reads and checks it.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    whole = F.from_json(F.concat(F.lit('{"body":'), F.col(payload), F.lit(',"end":0}')),
                        T.StructType([T.StructField("body", schema), T.StructField("end", T.IntegerType())]), {"allowSingleQuotes": "false"})
    return F.get(F.filter(F.array(whole), lambda w: w["end"] == 0), F.lit(0))["body"]


def non_empty(c: Column) -> Column:
    """True for a non-null, non-empty string (falsy values count as missing)."""
    return c.isNotNull() & (c != "")


def club_rank(team: Column) -> Column:
    """Zero-based position of a club code in the fixed club list, null if absent."""
    pos = F.array_position(F.array(*[F.lit(t) for t in CLUB_ORDER]), team)
    return F.when(pos > 0, (pos - 1).cast("int"))


def clock_seconds(text: Column) -> Column:
    """Seconds of an ``MM:SS`` clock text; minutes may exceed 59.  Null otherwise."""
    mins = F.regexp_extract(text, r"^(\d{2,}):[0-5]\d$", 1).try_cast("int")
    secs = F.regexp_extract(text, r"^\d{2,}:([0-5]\d)$", 1).try_cast("int")
    return F.when(text.rlike(r"^\d{2,}:[0-5]\d$"), (mins * 60 + secs).cast("int"))


def slug(label: Column) -> Column:
    """Archive name of a request label: lower case, space and / to _, : removed."""
    return F.translate(F.translate(F.lower(label), " /", "__"), ":", "")


def game_id_from_link(link: Column) -> Column:
    """Game id after the last ``/`` of a game-centre link (team order ignored)."""
    return F.regexp_extract(link, r"/(\d+)/?$", 1).try_cast("bigint")


def season_from_game_id(game_id: Column) -> Column:
    """Season code ``YYYY(YYYY+1)`` from the start year, the first four digits of a game id of any length."""
    y = F.substring(game_id.cast("string"), 1, 4).try_cast("int")
    return (y * 10000 + y + 1).cast("int")


def implied_probability(odds: Column) -> Column:
    """Win probability implied by American odds; null for null or zero odds."""
    return (
        F.when(odds > 0, F.lit(100.0) / (odds + 100))
        .when(odds < 0, -odds / (-odds + 100))
    )
