"""Typed player ids, account profiles and id resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.config import ACCOUNT_REGION, DEFAULT_API_HOST
from matchform.functions.text import id_game_name, id_is_valid, id_tag_line, percent_encode


def parse_player_ids(requests: DataFrame, id_col: str = "riot_id") -> DataFrame:
    """Split 'name#tag' at the first '#', strip Unicode white space, flag invalid ids."""
    rid = F.col(id_col)
    return requests.select(
        "request_id",
        id_game_name(rid).alias("game_name"),
        id_tag_line(rid).alias("tag_line"),
        id_is_valid(rid).alias("is_valid"),
    )


def latest_profiles(accounts: DataFrame) -> DataFrame:
    """One current account row per player: latest ``fetched_at``, ties by greatest name, nulls last.

    ``max_by`` over a struct ordering is a partial aggregate: each task keeps
    one candidate per player, whatever the number of snapshots.
    """
    order = F.struct(F.col("fetched_at"), F.col("gameName").isNotNull(), F.col("gameName"))
    row = F.struct("puuid", "gameName", "tagLine", "fetched_at")
    return accounts.groupBy("puuid").agg(F.max_by(row, order).alias("r")).select("r.*")


def account_lookup(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Resolve typed ids to players through the latest profiles, ignoring case.

    One row per request and resolved player; an invalid or unresolved request
    keeps one row with a null ``puuid`` so it stays visible.  Ids repeat a lot
    (popular players are requested often), so distinct normalised ids are
    resolved first and joined back: the profile join sees each id once.
    """
    parsed = _normalised_ids(requests)
    valid = parsed.where("is_valid")
    resolved = _resolve(valid, accounts)
    joined = valid.join(resolved, ["_name", "_tag"], "left").select(
        "request_id", "puuid", F.col("puuid").isNotNull().alias("resolved")
    )
    # Invalid requests have no key; kept out of the join, they cannot pile up
    # in the single shuffle partition that null keys hash to.
    invalid = parsed.where(~F.col("is_valid")).select(
        "request_id", F.lit(None).cast("string").alias("puuid"), F.lit(False).alias("resolved")
    )
    return joined.unionByName(invalid)


def resolved_players(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct players that any request resolves to (one pass over the requests)."""
    valid = _normalised_ids(requests).where("is_valid")
    return _resolve(valid, accounts).select("puuid").distinct()


def _normalised_ids(requests: DataFrame) -> DataFrame:
    """Parsed requests with lower-cased name and tag, the keys ids are resolved on."""
    return parse_player_ids(requests).withColumn("_name", F.lower("game_name")).withColumn("_tag", F.lower("tag_line"))


def _resolve(valid: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct normalised ids of valid requests, each with every player whose profile matches it."""
    profiles = latest_profiles(accounts).select(
        "puuid", F.lower("gameName").alias("_name"), F.lower("tagLine").alias("_tag")
    ).where(F.col("_name").isNotNull() & F.col("_tag").isNotNull())
    wanted = valid.select("_name", "_tag").distinct()
    return wanted.join(profiles, ["_name", "_tag"])


def request_urls(requests: DataFrame, host: str = DEFAULT_API_HOST, region: str = ACCOUNT_REGION) -> DataFrame:
    """Account-lookup URL of every valid typed id, with percent-encoded name and tag."""
    parsed = parse_player_ids(requests).where("is_valid")
    url = F.concat(
        F.lit(f"https://{region}.{host}/riot/account/v1/accounts/by-riot-id/"),
        percent_encode(F.col("game_name")),
        F.lit("/"),
        percent_encode(F.col("tag_line")),
    )
    return parsed.select("request_id", url.alias("url"))
