"""Landed API responses: classification, validation and unnesting of match documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.config import RAW_COLUMNS, RAW_SCHEMA
from matchform.functions.json import flatten, is_ok_response, parses_as_object

# Participant fields read from a match document, with the raw table's types.
# challenges and perks are nested objects; a string field receives their JSON text.
_PARTICIPANT_FIELDS = [
    f for f in RAW_SCHEMA.fields if f.name not in ("matchId", "gameCreation", "queueId", "ingested_at")
]
MATCH_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField(
            "metadata",
            T.StructType(
                [
                    T.StructField("dataVersion", T.StringType()),
                    T.StructField("matchId", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "info",
            T.StructType(
                [
                    T.StructField("gameCreation", T.LongType()),
                    T.StructField("queueId", T.LongType()),
                    T.StructField("participants", T.ArrayType(T.StructType(_PARTICIPANT_FIELDS))),
                ]
            ),
        ),
    ]
)

DOCUMENT_HEAD_SCHEMA = (
    "metadata struct<dataVersion: string, matchId: string, participants: array<string>>, "
    "info struct<gameCreation: bigint, gameDuration: bigint, queueId: bigint, platformId: string>"
)


def with_outcome(responses: DataFrame) -> DataFrame:
    """``responses`` with their ``outcome`` (ok, bad_json, http_error or transport_error) and whether they are ``retryable``."""
    status = F.col("status")
    outcome = (
        F.when(status.isNull(), F.lit("transport_error"))
        .when(status != 200, F.lit("http_error"))
        .when(~parses_as_object(F.col("body")), F.lit("bad_json"))
        .otherwise(F.lit("ok"))
    )
    retryable = status.isNull() | (status == 429) | status.between(500, 599)
    return responses.withColumns({"outcome": outcome, "retryable": retryable})


def response_decode(responses: DataFrame) -> DataFrame:
    """Every response without its text: what became of it, and whether to ask again."""
    return with_outcome(responses).select("response_id", "match_id", "attempt", "status", "outcome", "retryable")


def first_ok_responses(responses: DataFrame) -> DataFrame:
    """Per match id, its first ok response by ``requested_at``, ties by smallest ``response_id``.

    A partial ``min_by`` keeps one candidate per match in every task, so a
    match fetched many times never gathers its copies in one place.
    """
    ok = responses.where(is_ok_response(F.col("status"), F.col("body")))
    order = F.struct("requested_at", "response_id")
    chosen = F.struct("response_id", "requested_at", "body")
    return ok.groupBy("match_id").agg(F.min_by(chosen, order).alias("r")).select("match_id", "r.*")


def first_documents(responses: DataFrame) -> DataFrame:
    """Per match id, the parsed document (``doc``) of its first ok response and that one's ``requested_at``.

    Bodies are parsed before the choice, so only the fields that are read from
    them are shuffled, never whole bodies.
    """
    ok = responses.where(is_ok_response(F.col("status"), F.col("body")))
    parsed = ok.select(
        "match_id", "requested_at", "response_id", F.from_json("body", MATCH_DOCUMENT_SCHEMA).alias("doc")
    )
    first = F.min_by(F.struct("requested_at", "doc"), F.struct("requested_at", "response_id"))
    return parsed.groupBy("match_id").agg(first.alias("r")).select("match_id", "r.*")


def unnest_participants(documents: DataFrame) -> DataFrame:
    """One raw row per participant of each document.

    Documents have ``match_id``, ``requested_at`` and either the text of the
    ``body`` or the parsed ``doc``.  gameCreation and queueId come from the
    document's info; ingested_at is the response's request time; nested
    objects stay JSON text.
    """
    parsed = documents
    if "doc" not in documents.columns:
        parsed = documents.select(
            "match_id", "requested_at", F.from_json("body", MATCH_DOCUMENT_SCHEMA).alias("doc")
        )
    # posexplode_outer keeps Catalyst from inferring a "participants not
    # empty" filter below the projection, which would parse every body twice;
    # rows of null or empty lists (null position) are dropped after.
    exploded = parsed.select(
        "match_id",
        "requested_at",
        F.col("doc.info.gameCreation").alias("_gc"),
        F.col("doc.info.queueId").alias("_q"),
        F.posexplode_outer("doc.info.participants").alias("_pos", "p"),
    ).where(F.col("_pos").isNotNull())
    cols = []
    for name in RAW_COLUMNS:
        if name == "matchId":
            cols.append(F.col("match_id").alias(name))
        elif name == "gameCreation":
            cols.append(F.col("_gc").alias(name))
        elif name == "queueId":
            cols.append(F.col("_q").alias(name))
        elif name == "ingested_at":
            cols.append(F.col("requested_at").alias(name))
        else:
            cols.append(F.col(f"p.{name}").alias(name))
    return exploded.select(*cols)


def tracked_participants(documents: DataFrame, accounts: DataFrame) -> DataFrame:
    """Participants of the documents whose puuid is a tracked player (any account snapshot)."""
    tracked = accounts.select("puuid").where(F.col("puuid").isNotNull()).distinct()
    return unnest_participants(documents).join(tracked, "puuid", "left_semi").select(*RAW_COLUMNS)


def flat_documents(responses: DataFrame) -> DataFrame:
    """The head of every usable match document as plain columns with dotted names; the list of players stays an array."""
    ok = responses.where(is_ok_response(F.col("status"), F.col("body")))
    parsed = ok.select("response_id", "match_id", F.from_json("body", DOCUMENT_HEAD_SCHEMA).alias("doc"))
    return flatten(parsed.select("response_id", "match_id", "doc.*"))


def document_validation(responses: DataFrame) -> DataFrame:
    """Check usable documents against the expected match shape.

    Parses each body once into a VARIANT and reads the required paths from
    it; ``valid`` needs all required fields, an id equal to the requested one
    and exactly ten participants.
    """
    usable = responses.where(is_ok_response(F.col("status"), F.col("body")))
    v = F.try_parse_json(F.col("body"))
    docs = usable.select("response_id", "match_id", v.alias("v"))
    participants_array = F.try_variant_get(F.col("v"), "$.info.participants", "array<variant>")
    meta_id = F.try_variant_get(F.col("v"), "$.metadata.matchId", "string")
    required = {
        "metadata.matchId": meta_id,
        "info.gameCreation": F.try_variant_get(F.col("v"), "$.info.gameCreation", "string"),
        "info.queueId": F.try_variant_get(F.col("v"), "$.info.queueId", "string"),
        "info.participants": F.try_variant_get(F.col("v"), "$.info.participants", "string"),
    }
    missing = F.filter(
        F.array(*[F.when(expr.isNull(), F.lit(name)) for name, expr in required.items()]),
        lambda x: x.isNotNull(),
    )
    checked = docs.select(
        "response_id",
        "match_id",
        F.size(participants_array).alias("_n"),
        participants_array.isNotNull().alias("_is_list"),
        missing.alias("missing"),
        F.coalesce(meta_id != F.col("match_id"), F.lit(False)).alias("id_mismatch"),
    )
    participants = F.when(F.col("_is_list"), F.col("_n")).cast("int")
    return checked.select(
        "response_id",
        "match_id",
        participants.alias("participants"),
        "missing",
        "id_mismatch",
        ((F.size("missing") == 0) & ~F.col("id_mismatch") & F.coalesce(participants == 10, F.lit(False))).alias(
            "valid"
        ),
    )


def fetch_outcome(responses: DataFrame) -> DataFrame:
    """Per match id: requests, retries, whether any succeeded, the first success and last status."""
    ok = is_ok_response(F.col("status"), F.col("body"))
    order = F.struct("requested_at", "response_id")
    grouped = responses.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.bool_or(ok).alias("ok"),
        F.min_by(F.col("response_id"), F.when(ok, order)).alias("first_ok_response_id"),
        F.max_by(F.col("status"), order).alias("last_status"),
    )
    return grouped.select(
        "match_id",
        F.col("requests").cast("long"),
        F.col("retries").cast("long"),
        "ok",
        F.col("first_ok_response_id").cast("long"),
        F.col("last_status").cast("int"),
    )


ACCOUNT_SCHEMA = "puuid string, gameName string, tagLine string"


def parse_account_responses(responses: DataFrame, time_col: str = "fetched_at") -> DataFrame:
    """Account lookup answers (status, body) to account snapshots; failed answers give no row."""
    ok = responses.where(is_ok_response(F.col("status"), F.col("body")))
    return ok.select(F.from_json("body", ACCOUNT_SCHEMA).alias("a"), F.col(time_col).alias("fetched_at")).select(
        "a.puuid", "a.gameName", "a.tagLine", "fetched_at"
    ).where(F.col("puuid").isNotNull())


def parse_match_id_responses(responses: DataFrame, player_col: str = "puuid", time_col: str = "fetched_at") -> DataFrame:
    """Match-id list answers to ``match_id_lists`` rows; a body that is not a JSON array gives a null list."""
    ok = responses.where(F.coalesce(F.col("status") == 200, F.lit(False)))
    return ok.select(
        F.col(player_col).alias("puuid"),
        F.col(time_col).alias("fetched_at"),
        F.from_json("body", "array<string>").alias("match_ids"),
    )
