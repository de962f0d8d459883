"""Landing tables: one row per HTTP response, request context beside the body.

``Landing`` opens the seven landing tables under one folder.  A document is
*good* when its status is 200 and its body is a JSON object; everything else
is reported by ``failed_documents`` and skipped by the loads.  Landing rows
that share ``doc_id`` are identical copies; the jobs collapse them where a
count or listing needs it, and elsewhere the keyed merges absorb them, so
the large bodies are never shuffled just to remove copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.functions import is_good_document, is_json_object, is_valid_json

LANDING_TABLES = [
    "schedule_docs", "roster_docs", "pbp_docs", "shift_docs",
    "scoreboard_docs", "tracking_docs", "odds_docs",
]
# Tables whose rows record when the response reached storage.
LANDED_AT_TABLES = ["pbp_docs", "shift_docs", "odds_docs"]


class Landing:
    """The landing folder of one lake: ``<root>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.overrides = dict(overrides or {})

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """A landing table; ``overrides`` may stand in for any of them (a filtered view, a test input).

        Bodies are parsed right after the scan, so the scan's parallelism is the
        parsing parallelism.  A large lake has far more file splits than cores;
        a table stored in a few large row groups is spread round-robin over the
        cluster's cores first (filters and column pruning still reach the scan).
        """
        if name in self.overrides:
            return self.overrides[name]
        df = self.spark.read.parquet(self.path(name))
        cores = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
        return df

    def with_tables(self, **tables: DataFrame) -> "Landing":
        """The same landing folder with some tables replaced."""
        return Landing(self.spark, self.root, {**self.overrides, **tables})

    def good(self, name: str) -> DataFrame:
        """Good documents of a table (copies sharing ``doc_id`` not yet collapsed)."""
        return self.table(name).filter(is_good_document())

    def answered(self, name: str) -> DataFrame:
        """Responses with status 200, for jobs whose parse itself rejects bad bodies.

        ``parse_body`` gives null for a body that isn't a JSON object, so a job
        that keeps only rows with parsed content (a play, a shift) drops exactly
        the documents that are not good, and each large body is read once.
        """
        return self.table(name).filter(F.col("status") == 200)

    def good_distinct(self, name: str) -> DataFrame:
        """Good documents, one row per ``doc_id``."""
        return self.good(name).dropDuplicates(["doc_id"])


def failure_reason(status, payload):
    """Why a load must skip a response, or null for a good one."""
    return (
        F.when(status != 200, F.lit("http_status"))
        .when(payload.isNull(), F.lit("empty"))
        .when(is_json_object(payload), F.lit(None).cast("string"))
        .when(is_valid_json(payload), F.lit("not_object"))
        .otherwise(F.lit("unparsable"))
    )


def failed_documents(landing: Landing) -> DataFrame:
    """Every landed response a load must skip, with the first reason that applies."""
    parts = []
    for t in LANDING_TABLES:
        df = landing.table(t)
        parts.append(
            df.select(
                F.lit(t).alias("source_table"), "doc_id", "endpoint", "fetched_at", "status",
                failure_reason(F.col("status"), F.col("payload")).alias("reason"),
            ).filter(F.col("reason").isNotNull())
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["source_table", "doc_id"])


def request_label(table: str) -> F.Column:
    """The human label of a request, as the explorer names its archive files."""
    if table == "schedule_docs":
        return F.format_string("club schedule for %s %s", F.col("team"), F.col("season"))
    if table == "roster_docs":
        return F.format_string("roster for %s", F.col("team"))
    if table == "pbp_docs":
        return F.format_string("play by play for game %s", F.col("game_id"))
    if table == "shift_docs":
        return F.format_string("shift chart for game %s", F.col("game_id"))
    if table == "scoreboard_docs":
        day = F.date_format("game_date", "yyyy-MM-dd")
        return (
            F.when(F.col("endpoint") == "boxscore", F.format_string("boxscore for game %s", F.col("game_id")))
            .when(F.col("endpoint") == "score", F.format_string("daily scores for %s", day))
            .when(F.col("endpoint") == "schedule", F.format_string("weekly schedule for %s", day))
        )
    if table == "tracking_docs":
        return F.format_string("%s for player %s", F.col("endpoint"), F.col("player_id"))
    if table == "odds_docs":
        return F.format_string("partner game odds (%s)", F.lower("country"))
    raise ValueError(table)
