"""DuckDB SQL that states what the main jobs return, used to test them.

Each constant is a complete query over the stored tables registered as views
under their table names.  The Spark jobs are planned independently of these.
"""

from __future__ import annotations

from matchform.config import (
    JUNK_LANES,
    LOCAL_TIME_ZONE,
    ACCOUNT_REGION,
    DEFAULT_API_HOST,
    NARROW_BITS,
    NARROW_TYPES,
    RANKED_QUEUES,
    RAW_COLUMNS,
    RECENT_MATCHES,
    SILVER_TIEBREAK_COLUMNS,
)
from matchform.functions.text import WHITE_SPACE_CLASS

_QUEUES = ", ".join(str(q) for q in RANKED_QUEUES)
_JUNK = ", ".join(f"'{v}'" for v in JUNK_LANES)
_TIEBREAK = ", ".join(f"{c} ASC NULLS FIRST" for c in SILVER_TIEBREAK_COLUMNS)
_COUNTERS = [
    "kills", "deaths", "assists", "totalDamageDealtToChampions", "goldEarned", "visionScore",
    "totalMinionsKilled", "item0", "item1", "item2", "item3", "item4", "item5", "item6",
]

# Raw participant rows cleaned into distinct ranked matches.
SILVER_TRANSFORM_SQL = f"""
SELECT DISTINCT
  puuid,
  timezone('{LOCAL_TIME_ZONE}', timezone('UTC', epoch_ms(gameCreation))) AS fecha_local,
  championName,
  lane,
  CAST(round_even((kills + assists)::DOUBLE / (CASE WHEN deaths = 0 THEN 1 ELSE deaths END)::DOUBLE * 100, 0) / 100
       AS FLOAT) AS kda,
  win,
  {", ".join(f"CAST({c} AS INTEGER) AS {c}" for c in _COUNTERS)},
  gameCreation
FROM match_participants
WHERE queueId IN ({_QUEUES}) AND (lane IS NULL OR lane NOT IN ({_JUNK}))
"""


def _kpis_over(source: str) -> str:
    return f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY gameCreation DESC, {_TIEBREAK}) AS rn
  FROM {source}
), sums AS (
  SELECT puuid,
    count(*) AS games,
    count(*) FILTER (WHERE win) AS wins,
    coalesce(sum(kills), 0) AS k, coalesce(sum(deaths), 0) AS d, coalesce(sum(assists), 0) AS a,
    coalesce(sum(visionScore), 0) AS v,
    count(*) FILTER (WHERE rn > {RECENT_MATCHES}) AS bg,
    count(*) FILTER (WHERE rn > {RECENT_MATCHES} AND win) AS bw,
    coalesce(sum(kills) FILTER (WHERE rn > {RECENT_MATCHES}), 0) AS bk,
    coalesce(sum(deaths) FILTER (WHERE rn > {RECENT_MATCHES}), 0) AS bd,
    coalesce(sum(assists) FILTER (WHERE rn > {RECENT_MATCHES}), 0) AS ba,
    coalesce(sum(visionScore) FILTER (WHERE rn > {RECENT_MATCHES}), 0) AS bv
  FROM numbered GROUP BY puuid
)
SELECT puuid, games,
  wins::DOUBLE / games::DOUBLE * 100 AS win_rate,
  CASE WHEN bg > 0 THEN wins::DOUBLE / games::DOUBLE * 100 - bw::DOUBLE / bg::DOUBLE * 100 END AS win_rate_delta,
  (k + a)::DOUBLE / (CASE WHEN d = 0 THEN 1 ELSE d END)::DOUBLE AS kda,
  (k + a)::DOUBLE / (CASE WHEN d = 0 THEN 1 ELSE d END)::DOUBLE
    - (bk + ba)::DOUBLE / (CASE WHEN bd = 0 THEN 1 ELSE bd END)::DOUBLE AS kda_delta,
  v::DOUBLE / games::DOUBLE AS vision,
  CASE WHEN bg > 0 THEN v::DOUBLE / games::DOUBLE - bv::DOUBLE / bg::DOUBLE END AS vision_delta
FROM sums
"""


# Per-player KPIs and recent-five deltas over the stored cleaned table.
PLAYER_KPIS_SQL = _kpis_over("ranked_matches")

# Per-player KPIs over a fresh cleaning of the raw table.
PLAYER_KPIS_FROM_BRONZE_SQL = _kpis_over(f"({SILVER_TRANSFORM_SQL})")

_POOL_BASE = """
SELECT puuid, championName,
  count(fecha_local) AS games,
  CASE WHEN count(fecha_local) > 0
       THEN round_even((count(*) FILTER (WHERE win))::DOUBLE / count(fecha_local)::DOUBLE * 100 * 10, 0) / 10 END
    AS win_rate,
  CASE WHEN sum(deaths) <> 0 THEN round_even(sum(kills)::DOUBLE / sum(deaths)::DOUBLE * 100, 0) / 100 END AS kda
FROM ranked_matches WHERE championName IS NOT NULL
GROUP BY puuid, championName
"""

# Champion pool per player with its rank by games.
CHAMPION_POOL_SQL = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY puuid ORDER BY games DESC, championName ASC) AS INTEGER) AS position
FROM ({_POOL_BASE})
"""

# Per-champion figures across all players.
CHAMPION_META_SQL = """
SELECT championName, count(DISTINCT puuid) AS players, count(*) AS games,
  (count(*) FILTER (WHERE win))::DOUBLE / count(*)::DOUBLE * 100 AS win_rate,
  (coalesce(sum(kills), 0) + coalesce(sum(assists), 0))::DOUBLE
    / (CASE WHEN coalesce(sum(deaths), 0) = 0 THEN 1 ELSE sum(deaths) END)::DOUBLE AS kda
FROM ranked_matches WHERE championName IS NOT NULL GROUP BY championName
"""

# Every stored match numbered newest first per player.
MATCH_HISTORY_SQL = f"""
SELECT puuid, gameCreation, fecha_local, championName, win, kda,
  CAST(row_number() OVER (PARTITION BY puuid ORDER BY gameCreation DESC, {_TIEBREAK}) AS INTEGER) AS recency
FROM ranked_matches
"""

# The five newest stored matches per player.
RECENT_MATCHES_SQL = f"SELECT * FROM ({MATCH_HISTORY_SQL}) WHERE recency <= {RECENT_MATCHES}"

# Latest stored match per player.
HIGH_WATER_MARK_SQL = """
SELECT puuid, max(gameCreation) AS latest_game,
  CAST(epoch_ms(max(gameCreation)) AS TIMESTAMP) AS latest_game_utc, count(*) AS rows
FROM ranked_matches GROUP BY puuid
"""

# Raw rows the next incremental load would pick up.
PENDING_ROWS_SQL = """
SELECT m.* FROM match_participants m
LEFT JOIN (SELECT puuid, max(gameCreation) AS mark FROM ranked_matches GROUP BY puuid) k USING (puuid)
WHERE k.mark IS NULL OR m.gameCreation > k.mark
"""

# Rows appended by the incremental load.
SILVER_REFRESH_SQL = SILVER_TRANSFORM_SQL.replace(
    "FROM match_participants", "FROM (" + PENDING_ROWS_SQL + ") AS match_participants"
)

# Per-player daily form.
DAILY_FORM_SQL = """
SELECT puuid, CAST(fecha_local AS DATE) AS day, count(*) AS games, count(*) FILTER (WHERE win) AS wins,
  (count(*) FILTER (WHERE win))::DOUBLE / count(*)::DOUBLE * 100 AS win_rate,
  (coalesce(sum(kills), 0) + coalesce(sum(assists), 0))::DOUBLE
    / (CASE WHEN coalesce(sum(deaths), 0) = 0 THEN 1 ELSE sum(deaths) END)::DOUBLE AS kda,
  coalesce(sum(visionScore), 0)::DOUBLE / count(*)::DOUBLE AS vision
FROM ranked_matches GROUP BY puuid, CAST(fecha_local AS DATE)
"""

# Rolling ten-match form per stored match.
ROLLING_FORM_SQL = f"""
WITH h AS (
  SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY gameCreation DESC, {_TIEBREAK}) AS recency
  FROM ranked_matches
)
SELECT puuid, gameCreation, CAST(recency AS INTEGER) AS recency,
  CAST(count(*) OVER w AS INTEGER) AS games_in_window,
  (count(*) FILTER (WHERE win) OVER w)::DOUBLE / (count(*) OVER w)::DOUBLE * 100 AS rolling_win_rate,
  (coalesce(sum(kills) OVER w, 0) + coalesce(sum(assists) OVER w, 0))::DOUBLE
    / (CASE WHEN coalesce(sum(deaths) OVER w, 0) = 0 THEN 1 ELSE sum(deaths) OVER w END)::DOUBLE AS rolling_kda
FROM h
WINDOW w AS (PARTITION BY puuid ORDER BY recency ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
"""

_POOL_RANKED = f"""
SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY games DESC, championName ASC) AS position,
  count(*) OVER (PARTITION BY puuid) AS n, sum(games) OVER (PARTITION BY puuid) AS total
FROM ({_POOL_BASE})
"""

# Bar-chart rows: 1 is the least played champion.
CHAMPION_BAR_DATA_SQL = f"""
SELECT puuid, championName, games, win_rate, kda, CAST(n - position + 1 AS INTEGER) AS bar_order FROM ({_POOL_RANKED})
"""

# Treemap rows: each champion's share of the player's games.
CHAMPION_TREEMAP_DATA_SQL = f"""
SELECT puuid, championName, games, win_rate, kda,
  CASE WHEN total <> 0 THEN games::DOUBLE / total::DOUBLE END AS share
FROM ({_POOL_RANKED})
"""

# Stored rows, latest stored match and waiting raw rows per player.
PENDING_STATUS_SQL = """
WITH s AS (SELECT puuid, count(*) AS stored_rows, max(gameCreation) AS latest_game FROM ranked_matches GROUP BY puuid),
players AS (SELECT puuid FROM ranked_matches UNION SELECT puuid FROM match_participants),
p AS (
  SELECT m.puuid, count(*) AS pending_rows FROM match_participants m LEFT JOIN s USING (puuid)
  WHERE s.latest_game IS NULL OR m.gameCreation > s.latest_game GROUP BY m.puuid
)
SELECT players.puuid, coalesce(s.stored_rows, 0) AS stored_rows, s.latest_game,
  coalesce(p.pending_rows, 0) AS pending_rows, coalesce(p.pending_rows, 0) > 0 AS has_pending
FROM players LEFT JOIN s USING (puuid) LEFT JOIN p USING (puuid)
"""

# Per-player counts before and after one incremental load.
LOAD_AUDIT_SQL = f"""
WITH b AS (SELECT puuid, count(*) AS n FROM ranked_matches GROUP BY puuid),
a AS (SELECT puuid, count(*) AS n FROM ({SILVER_REFRESH_SQL}) GROUP BY puuid),
players AS (SELECT puuid FROM b UNION SELECT puuid FROM a)
SELECT puuid, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_added,
  coalesce(b.n, 0) + coalesce(a.n, 0) AS rows_after
FROM players LEFT JOIN b USING (puuid) LEFT JOIN a USING (puuid)
"""

# Cleaned rows at or below their player's mark that the cleaned table lacks.
LATE_ROWS_SQL = f"""
SELECT c.* FROM ({SILVER_TRANSFORM_SQL}) c
JOIN (SELECT puuid, max(gameCreation) AS mark FROM ranked_matches GROUP BY puuid) k USING (puuid)
WHERE c.gameCreation <= k.mark
  AND NOT EXISTS (SELECT 1 FROM ranked_matches r WHERE r.puuid = c.puuid AND r.gameCreation = c.gameCreation)
"""

# Distinct rows of the cleaned table.
SILVER_DEDUP_SQL = "SELECT DISTINCT * FROM ranked_matches"


def _wrap(column: str, bits: int, kind: str) -> str:
    half, full = 1 << (bits - 1), 1 << bits
    return f"CAST((({column} + {half}) % {full} + {full}) % {full} - {half} AS {kind}) AS {column}"


_NARROW_SQL_TYPES = {"tinyint": (8, "TINYINT"), "smallint": (16, "SMALLINT"), "int": (32, "INTEGER")}

# Cleaning with the original narrow, wrapping counter types.
SILVER_TRANSFORM_NARROW_SQL = f"""
SELECT DISTINCT
  puuid,
  timezone('{LOCAL_TIME_ZONE}', timezone('UTC', epoch_ms(gameCreation))) AS fecha_local,
  championName,
  lane,
  CAST(round_even((kills + assists)::DOUBLE / (CASE WHEN deaths = 0 THEN 1 ELSE deaths END)::DOUBLE * 100, 0) / 100
       AS FLOAT) AS kda,
  win,
  {", ".join(_wrap(c, *_NARROW_SQL_TYPES[NARROW_TYPES[c]]) for c in _COUNTERS)},
  gameCreation
FROM match_participants
WHERE queueId IN ({_QUEUES}) AND (lane IS NULL OR lane NOT IN ({_JUNK}))
"""

# Raw rows, matches, re-fetched matches and exact duplicates per player.
BRONZE_DUPLICATES_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM match_participants GROUP BY ALL),
m AS (SELECT puuid, matchId, sum(c) AS n, count(*) AS k FROM d GROUP BY puuid, matchId)
SELECT puuid, CAST(sum(n) AS BIGINT) AS rows, count(matchId) AS matches,
  count(*) FILTER (WHERE matchId IS NOT NULL AND n > 1) AS refetched_matches,
  CAST(sum(n) - sum(k) AS BIGINT) AS exact_duplicates
FROM m GROUP BY puuid
"""

# One row per element of the landed match id lists.
MATCH_ID_LIST_SQL = """
SELECT puuid, fetched_at, CAST(generate_subscripts(match_ids, 1) AS INTEGER) AS position, unnest(match_ids) AS match_id
FROM match_id_lists WHERE match_ids IS NOT NULL AND len(match_ids) > 0
"""

_KEY_MATCH = "s.puuid = t.puuid AND s.gameCreation = t.gameCreation"

# Cleaned table after an insert-only merge of the freshly cleaned raw table.
MERGE_INSERT_ONLY_SQL = f"""
SELECT * FROM ranked_matches
UNION ALL
SELECT s.* FROM ({SILVER_TRANSFORM_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ranked_matches t WHERE {_KEY_MATCH})
"""

# Cleaned table after an upsert of the freshly cleaned raw table (one source row per key).
MERGE_UPSERT_SQL = f"""
WITH s AS ({SILVER_TRANSFORM_SQL})
SELECT t.* FROM ranked_matches t WHERE NOT EXISTS (SELECT 1 FROM s WHERE {_KEY_MATCH})
UNION ALL
SELECT s.* FROM ranked_matches t JOIN s ON {_KEY_MATCH}
UNION ALL
SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM ranked_matches t WHERE {_KEY_MATCH})
"""

# Cleaned table after appending cleaned rows that carry teamPosition.
WRITE_SCHEMA_MERGE_SQL = SILVER_TRANSFORM_SQL.replace("  gameCreation\nFROM", "  gameCreation,\n  teamPosition\nFROM")
WRITE_SCHEMA_MERGE_SQL = f"""
SELECT *, CAST(NULL AS VARCHAR) AS teamPosition FROM ranked_matches
UNION ALL
{WRITE_SCHEMA_MERGE_SQL}
"""

# Rows per local match month of the cleaned raw table.
WRITE_PARTITIONED_SQL = f"""
SELECT strftime(fecha_local, '%Y-%m') AS month, count(*) AS rows FROM ({SILVER_TRANSFORM_SQL}) GROUP BY 1
"""

# Outcome of writing the cleaned batch to the stored cleaned table under each save mode (each from the same start).
WRITE_MODES_SQL = f"""
WITH b AS (SELECT count(*) AS n FROM ({SILVER_TRANSFORM_SQL})), t AS (SELECT count(*) AS n FROM ranked_matches)
SELECT 'overwrite' AS mode, false AS raised, b.n AS rows_after FROM b
UNION ALL SELECT 'append', false, t.n + b.n FROM t, b
UNION ALL SELECT 'error', true, t.n FROM t
UNION ALL SELECT 'ignore', false, t.n FROM t
"""

# Longest and current winning runs per player.
WIN_STREAKS_SQL = f"""
WITH h AS (
  SELECT puuid, win, row_number() OVER (PARTITION BY puuid ORDER BY gameCreation DESC, {_TIEBREAK}) AS r
  FROM ranked_matches
), w AS (
  SELECT puuid, r - row_number() OVER (PARTITION BY puuid ORDER BY r) AS island FROM h WHERE win
), runs AS (SELECT puuid, island, count(*) AS n FROM w GROUP BY puuid, island),
g AS (SELECT puuid, count(*) AS games FROM ranked_matches GROUP BY puuid)
SELECT g.puuid, g.games,
  CAST(coalesce(max(runs.n), 0) AS INTEGER) AS longest_win_streak,
  CAST(coalesce(max(runs.n) FILTER (WHERE runs.island = 0), 0) AS INTEGER) AS current_win_streak
FROM g LEFT JOIN runs USING (puuid) GROUP BY g.puuid, g.games
"""

# KPIs, after one incremental load, of the players who gained rows.
CHANGED_PLAYER_KPIS_SQL = _kpis_over(
    f"""(SELECT * FROM (SELECT * FROM ranked_matches UNION ALL {SILVER_REFRESH_SQL})
        WHERE puuid IN (SELECT puuid FROM ({SILVER_REFRESH_SQL})))"""
)

# Latest account row per player.
PROFILE_SNAPSHOT_SQL = """
SELECT puuid, gameName, tagLine, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY puuid ORDER BY fetched_at DESC, gameName DESC NULLS LAST) AS rn
  FROM accounts
) WHERE rn = 1
"""

# Per player and lane: games, win rate and pooled KDA.
LANE_BREAKDOWN_SQL = """
SELECT puuid, lane, count(*) AS games,
  (count(*) FILTER (WHERE win))::DOUBLE / count(*)::DOUBLE * 100 AS win_rate,
  (coalesce(sum(kills), 0) + coalesce(sum(assists), 0))::DOUBLE
    / (CASE WHEN coalesce(sum(deaths), 0) = 0 THEN 1 ELSE sum(deaths) END)::DOUBLE AS kda
FROM ranked_matches GROUP BY puuid, lane
"""

# Per champion and local month across players.
CHAMPION_TREND_SQL = """
SELECT championName, strftime(fecha_local, '%Y-%m') AS month, count(*) AS games, count(DISTINCT puuid) AS players,
  (count(*) FILTER (WHERE win))::DOUBLE / count(*)::DOUBLE * 100 AS win_rate
FROM ranked_matches WHERE championName IS NOT NULL GROUP BY 1, 2
"""

# Per champion and item: games holding the item in any slot, and their win rate.
ITEM_POPULARITY_SQL = """
WITH slots AS (
  SELECT DISTINCT rowid AS r, championName, win, unnest([item0, item1, item2, item3, item4, item5, item6]) AS item
  FROM (SELECT row_number() OVER () AS rowid, * FROM ranked_matches WHERE championName IS NOT NULL)
)
SELECT championName, CAST(item AS INTEGER) AS item, count(*) AS games,
  (count(*) FILTER (WHERE win))::DOUBLE / count(*)::DOUBLE * 100 AS win_rate
FROM slots WHERE item IS NOT NULL AND item <> 0 GROUP BY 1, 2
"""

_STRIP = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
_VALID_ID = "coalesce(strpos(riot_id, '#') > 0, false)"

# Typed ids split at the first '#', white space stripped from both parts.
PARSE_PLAYER_IDS_SQL = f"""
SELECT request_id,
  CASE WHEN {_VALID_ID} THEN regexp_replace(substr(riot_id, 1, strpos(riot_id, '#') - 1), '{_STRIP}', '', 'g') END
    AS game_name,
  CASE WHEN {_VALID_ID} THEN regexp_replace(substr(riot_id, strpos(riot_id, '#') + 1), '{_STRIP}', '', 'g') END
    AS tag_line,
  {_VALID_ID} AS is_valid
FROM player_requests
"""

# Requests resolved through each player's latest profile, ignoring case.
ACCOUNT_LOOKUP_SQL = f"""
WITH p AS ({PARSE_PLAYER_IDS_SQL}), profiles AS ({PROFILE_SNAPSHOT_SQL})
SELECT p.request_id, r.puuid, r.puuid IS NOT NULL AS resolved
FROM p LEFT JOIN profiles r
  ON p.is_valid AND lower(p.game_name) = lower(r.gameName) AND lower(p.tag_line) = lower(r.tagLine)
"""

# KPIs of every player some request resolves to.
REQUESTED_PLAYER_KPIS_SQL = _kpis_over(
    f"(SELECT * FROM ranked_matches WHERE puuid IN (SELECT puuid FROM ({ACCOUNT_LOOKUP_SQL}) WHERE resolved))"
)

# KPIs of the players the most requested typed id (ties: smallest text) resolves to.
SINGLE_PLAYER_REPORT_SQL = _kpis_over(
    f"""(SELECT * FROM ranked_matches WHERE puuid IN (
      SELECT puuid FROM ({ACCOUNT_LOOKUP_SQL}) a JOIN player_requests q USING (request_id)
      WHERE a.resolved AND q.riot_id = (
        SELECT riot_id FROM player_requests WHERE strpos(riot_id, '#') > 0
        GROUP BY riot_id ORDER BY count(*) DESC, riot_id LIMIT 1)))"""
)

# The three KPI cards per player, two decimals, '%' on win rate only.
KPI_CARDS_SQL = f"""
WITH k AS ({PLAYER_KPIS_SQL})
SELECT puuid, 'win_rate' AS metric, printf('%.2f', win_rate) || '%' AS value_text,
  printf('%.2f', win_rate_delta) || '%' AS delta_text FROM k
UNION ALL SELECT puuid, 'kda', printf('%.2f', kda), printf('%.2f', kda_delta) FROM k
UNION ALL SELECT puuid, 'vision', printf('%.2f', vision), printf('%.2f', vision_delta) FROM k
"""

# Stored counters outside their original narrow integer types.
NARROW_TYPE_OVERFLOW_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, '{kind}' AS narrow_type,
  count(*) FILTER (WHERE {c} < {-(1 << (NARROW_BITS[kind] - 1))} OR {c} > {(1 << (NARROW_BITS[kind] - 1)) - 1})
    AS out_of_range,
  count(*) FILTER (WHERE {c} IS NULL) AS nulls, CAST(max({c}) AS INTEGER) AS max_value FROM ranked_matches"""
    for c, kind in NARROW_TYPES.items()
)

_OK_RESPONSE = "status = 200 AND json_valid(body) AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'"
_LISTED = "SELECT DISTINCT puuid, unnest(match_ids) AS match_id FROM match_id_lists"

# Listed match ids without a usable response, with how many players list each.
PENDING_MATCH_FETCHES_SQL = f"""
SELECT l.match_id, count(DISTINCT l.puuid) AS listed_by FROM ({_LISTED}) l
WHERE l.match_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM match_responses r WHERE r.match_id = l.match_id AND {_OK_RESPONSE})
GROUP BY l.match_id
"""

# Per listing player: listed, fetched and landed match ids.
INGEST_COVERAGE_SQL = f"""
WITH l AS (SELECT DISTINCT puuid, match_id FROM ({_LISTED}) WHERE match_id IS NOT NULL),
ok AS (SELECT DISTINCT match_id FROM match_responses WHERE {_OK_RESPONSE}),
landed AS (SELECT DISTINCT puuid, matchId AS match_id FROM match_participants),
players AS (SELECT DISTINCT puuid FROM match_id_lists)
SELECT p.puuid,
  count(l.match_id) AS listed,
  count(l.match_id) FILTER (WHERE l.match_id IN (SELECT match_id FROM ok)) AS fetched,
  count(l.match_id) FILTER (WHERE EXISTS (
    SELECT 1 FROM landed d WHERE d.puuid = l.puuid AND d.match_id = l.match_id)) AS landed,
  count(l.match_id) - count(l.match_id) FILTER (WHERE l.match_id IN (SELECT match_id FROM ok)) AS missing_fetch
FROM players p LEFT JOIN l USING (puuid) GROUP BY p.puuid
"""

# Account lookup URL of every valid typed id (url_encode keeps only A-Z a-z 0-9 - . _ ~).
REQUEST_URLS_SQL = f"""
SELECT request_id,
  'https://{ACCOUNT_REGION}.{DEFAULT_API_HOST}/riot/account/v1/accounts/by-riot-id/'
    || url_encode(game_name) || '/' || url_encode(tag_line) AS url
FROM ({PARSE_PLAYER_IDS_SQL}) WHERE is_valid
"""

# Every landed response classified, with whether a retry may help.
RESPONSE_DECODE_SQL = f"""
SELECT response_id, match_id, attempt, status,
  CASE WHEN status IS NULL THEN 'transport_error' WHEN status <> 200 THEN 'http_error'
       WHEN body IS NULL OR NOT ({_OK_RESPONSE}) THEN 'bad_json' ELSE 'ok' END AS outcome,
  coalesce(status IS NULL OR status = 429 OR status BETWEEN 500 AND 599, false) AS retryable
FROM match_responses
"""

# Per match id: requests, retries, first usable answer and last status.
FETCH_OUTCOME_SQL = f"""
SELECT match_id, count(*) AS requests, count(*) FILTER (WHERE attempt > 1) AS retries,
  coalesce(bool_or({_OK_RESPONSE}), false) AS ok,
  arg_min(response_id, (requested_at, response_id)) FILTER (WHERE {_OK_RESPONSE}) AS first_ok_response_id,
  arg_max(status, (requested_at, response_id)) AS last_status
FROM match_responses GROUP BY match_id
"""

_RECONCILE_KEY = "{a}.puuid = {b}.puuid AND {a}.gameCreation = {b}.gameCreation"
_DIFFERING = ", ".join(
    f"CASE WHEN s.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in SILVER_TIEBREAK_COLUMNS
)

# Keys whose stored rows and freshly cleaned rows are not one equal row each.
RECONCILE_SILVER_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ({SILVER_TRANSFORM_SQL})),
t AS (SELECT DISTINCT * FROM ranked_matches),
sn AS (SELECT puuid, gameCreation, count(*) AS n FROM s GROUP BY ALL),
tn AS (SELECT puuid, gameCreation, count(*) AS n FROM t GROUP BY ALL),
k AS (
  SELECT coalesce(sn.puuid, tn.puuid) AS puuid, coalesce(sn.gameCreation, tn.gameCreation) AS gameCreation,
    CASE WHEN sn.n IS NULL THEN 'only_target' WHEN tn.n IS NULL THEN 'only_source'
         WHEN sn.n > 1 OR tn.n > 1 THEN 'ambiguous' ELSE 'differs' END AS status
  FROM sn FULL JOIN tn ON {_RECONCILE_KEY.format(a="sn", b="tn")}
), d AS (
  SELECT k.puuid, k.gameCreation, k.status,
    CASE WHEN k.status = 'differs' THEN list_filter([{_DIFFERING}], lambda x: x IS NOT NULL) END AS differing
  FROM k
  LEFT JOIN s ON k.status = 'differs' AND {_RECONCILE_KEY.format(a="s", b="k")}
  LEFT JOIN t ON k.status = 'differs' AND {_RECONCILE_KEY.format(a="t", b="k")}
)
SELECT * FROM d WHERE status <> 'differs' OR len(differing) > 0
"""

# The streamed KPIs, once the whole raw table has arrived, equal the batch KPIs from raw rows.
PLAYER_KPIS_STREAM_SQL = PLAYER_KPIS_FROM_BRONZE_SQL

# Per player: mean damage, gold and minions per match, and pooled damage per gold.
PLAYER_ECONOMY_SQL = """
SELECT puuid, count(*) AS games,
  sum(totalDamageDealtToChampions)::DOUBLE / count(totalDamageDealtToChampions)::DOUBLE AS avg_damage,
  sum(goldEarned)::DOUBLE / count(goldEarned)::DOUBLE AS avg_gold,
  sum(totalMinionsKilled)::DOUBLE / count(totalMinionsKilled)::DOUBLE AS avg_minions,
  CASE WHEN sum(goldEarned) FILTER (WHERE totalDamageDealtToChampions IS NOT NULL) <> 0 THEN
    (sum(totalDamageDealtToChampions) FILTER (WHERE goldEarned IS NOT NULL))::DOUBLE
    / (sum(goldEarned) FILTER (WHERE totalDamageDealtToChampions IS NOT NULL))::DOUBLE END AS damage_per_gold
FROM ranked_matches GROUP BY puuid
"""

# Per player and queue of the raw table: rows, distinct matches, ranked or not.
QUEUE_MIX_SQL = f"""
SELECT puuid, queueId, count(*) AS rows, count(DISTINCT matchId) AS matches,
  coalesce(queueId IN ({_QUEUES}), false) AS ranked
FROM match_participants GROUP BY puuid, queueId
"""

# The champion pool under its display labels.
CHAMPION_POOL_DISPLAY_SQL = f"""
SELECT puuid, games AS "Partidas Jugadas", championName AS "Campeón", win_rate AS "Winrate (%)", kda AS "KDA",
  position
FROM ({CHAMPION_POOL_SQL})
"""

# The latest raw row of each player and match; ties go by the other columns in table order.
_FETCH_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in RAW_COLUMNS if c not in ("puuid", "matchId", "ingested_at"))
BRONZE_COMPACT_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY puuid, matchId ORDER BY ingested_at DESC NULLS LAST, {_FETCH_ORDER}) AS n
  FROM match_participants)
WHERE n = 1
"""

# Ranked matches cleaned from the latest fetches, and stored ones that these lack.
_FRESH_SILVER = SILVER_TRANSFORM_SQL.replace("match_participants", f"({BRONZE_COMPACT_SQL})")
SILVER_REPAIR_SQL = f"""
WITH fresh AS ({_FRESH_SILVER})
SELECT * FROM fresh
UNION ALL
SELECT DISTINCT * FROM ranked_matches t
WHERE NOT EXISTS (SELECT 1 FROM fresh s WHERE {_KEY_MATCH})
"""

# Share of the other players below, for each measure; percent_rank counts just that.
PLAYER_STANDING_SQL = "SELECT puuid, games, " + ", ".join(
    f"{m}, percent_rank() OVER (ORDER BY {m}) * 100 AS {m}_standing" for m in ("win_rate", "kda", "vision")
) + f" FROM ({PLAYER_KPIS_SQL})"

# Names by first appearance after another name.
PROFILE_HISTORY_SQL = """
WITH named AS (SELECT DISTINCT puuid, gameName, tagLine, fetched_at FROM accounts WHERE gameName IS NOT NULL),
known AS (
  SELECT *, row_number() OVER w AS n, lag(gameName) OVER w AS name_before, lag(tagLine) OVER w AS tag_before
  FROM named WINDOW w AS (PARTITION BY puuid ORDER BY fetched_at, gameName, tagLine NULLS FIRST)
), starts AS (
  SELECT * FROM known
  WHERE n = 1 OR gameName IS DISTINCT FROM name_before OR tagLine IS DISTINCT FROM tag_before
)
SELECT puuid, gameName, tagLine, fetched_at AS valid_from,
  lead(fetched_at) OVER (PARTITION BY puuid ORDER BY n) AS valid_to
FROM starts
"""

# Full lists without a match in common with the player's previous list.
HISTORY_GAPS_SQL = """
WITH lists AS (
  SELECT puuid, fetched_at, list_filter(list_distinct(flatten(list(match_ids))), lambda x: x IS NOT NULL) AS ids
  FROM match_id_lists WHERE match_ids IS NOT NULL GROUP BY ALL
), known AS (
  SELECT *, lag(fetched_at) OVER w AS gap_from, lag(ids) OVER w AS ids_before
  FROM lists WINDOW w AS (PARTITION BY puuid ORDER BY fetched_at)
)
SELECT puuid, gap_from, fetched_at AS gap_to, len(ids)::INTEGER AS listed,
  'lol/match/v5/matches/by-puuid/' || url_encode(puuid) || '/ids?start=' || len(ids) || '&count=20&endTime='
    || floor(epoch(fetched_at))::BIGINT || coalesce('&startTime=' || floor(epoch(gap_from))::BIGINT, '') AS endpoint
FROM known WHERE len(ids) >= 20 AND (gap_from IS NULL OR NOT list_has_any(ids, ids_before))
"""
