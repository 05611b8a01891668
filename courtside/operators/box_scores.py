"""Box-score staging: records of the latest documents, counts and the per-date sync plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.latest import CURRENT_PLAYER_ROWS_SQL
from courtside.functions.minutes import minutes_readable, minutes_to_seconds
from courtside.functions.seasons import BOX_SCORE_START, era_by_calendar
from courtside.operators.ingest import game_index
from courtside.schemas import BOX_RESULT_SETS
from courtside.session import checkpoint_root
from courtside.sources import payloads

ENTITY_RESULT_SET = {"player": "PlayerStats", "team": "TeamStats"}


def minutes_parse(docs: DataFrame) -> DataFrame:
    """Seconds played of each player record of each game's latest document."""
    recs = payloads.records(payloads.latest_documents(docs), "PlayerStats", keys=[])
    return recs.select(
        "GAME_ID",
        "PLAYER_ID",
        "MIN",
        minutes_to_seconds(F.col("MIN")).alias("seconds"),
        minutes_readable(F.col("MIN")).alias("readable"),
    )


def staged_rows_per_date(docs: DataFrame) -> DataFrame:
    """Records per landed game date and entity in the latest document of each game."""
    counts = payloads.record_counts(payloads.latest_documents(docs))
    long = counts.select(
        "game_date",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(e).alias("entity"), F.col(f"{rs}_records").alias("n"))
                    for e, rs in ENTITY_RESULT_SET.items()
                ]
            )
        ).alias("_e"),
    )
    return (
        long.groupBy("game_date", F.col("_e.entity").alias("entity"))
        .agg(F.sum("_e.n").cast("bigint").alias("rows"))
        .where(F.col("rows") > 0)
    )


def chosen_documents(docs: DataFrame, team_logs: DataFrame, since: str = BOX_SCORE_START) -> DataFrame:
    """The latest document of each indexed game since ``since``, with the game's date as index_date.

    (The landed ``game_date`` text stays; names differ only in case would collide.)
    """
    games = game_index(team_logs, since).withColumnsRenamed({"GAME_ID": "_index_game_id", "GAME_DATE": "index_date"})
    latest = payloads.latest_documents(docs)
    joined = latest.join(games, latest["game_id"] == games["_index_game_id"], "inner")
    return joined.drop("_index_game_id")


def checked_documents(docs: DataFrame, team_logs: DataFrame, result_set: str) -> DataFrame:
    """The chosen documents with typed records and validity, checkpointed so that bodies are read and parsed once."""
    chosen = chosen_documents(docs, team_logs).select("index_date", "game_id", "fetched_at", "body")
    checkpoint_root(docs.sparkSession)
    return payloads.checked_documents(chosen, result_set).checkpoint()


def staged_records(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records of the dates to load, and the invalid documents that hold back the others.

    A date with any invalid document is held back whole so it is never loaded
    half-way. The records carry _GAME_DATE and era.
    """
    bad = checked.where(~F.col("valid")).select(F.col("index_date").alias("GAME_DATE"), "game_id", "fetched_at")
    bad_dates = bad.select(F.col("GAME_DATE").alias("index_date")).distinct()
    good = checked.join(bad_dates, "index_date", "left_anti")
    recs = good.select("index_date", F.inline("records"))
    out = recs.select("*", F.col("index_date").alias("_GAME_DATE"), era_by_calendar("index_date").alias("era"))
    return out.drop("index_date"), bad


def sync_plan(dates: DataFrame, staged: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per date: 'skip' when nothing is staged or counts match, 'create' if not loaded, else 'replace'.

    ``dates`` has GAME_DATE; ``staged`` and ``loaded`` have GAME_DATE and a count
    column (``staged``, ``loaded_rows``).
    """
    plan = dates.join(staged, "GAME_DATE", "left").join(loaded, "GAME_DATE", "left")
    staged_n = F.coalesce(F.col("staged"), F.lit(0)).cast("bigint")
    action = (
        F.when((staged_n == 0) | (staged_n == F.col("loaded_rows")), F.lit("skip"))
        .when(F.col("loaded_rows").isNull(), F.lit("create"))
        .otherwise(F.lit("replace"))
    )
    return plan.select("GAME_DATE", staged_n.alias("staged"), F.col("loaded_rows").cast("bigint"), action.alias("action"))


def box_score_sync_plan(checked: DataFrame, team_logs: DataFrame, loaded: DataFrame) -> DataFrame:
    """Sync plan of a box-score table against the records of the latest documents."""
    dates = game_index(team_logs, BOX_SCORE_START).select("GAME_DATE").distinct()
    counts = F.sum(F.coalesce(F.array_size("records"), F.lit(0))).alias("staged")
    staged = checked.groupBy(F.col("index_date").alias("GAME_DATE")).agg(counts)
    loaded_counts = loaded.groupBy(F.col("_GAME_DATE").alias("GAME_DATE")).agg(
        F.count(F.lit(1)).alias("loaded_rows")
    )
    return sync_plan(dates, staged, loaded_counts)


def detail_repair_plan(expected: DataFrame, staged: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per date: 'skip' if loaded equals expected, else 'skip' if staged equals loaded, else 'reload'.

    NULL equals nothing, not even 0; only the staged count defaults to 0.
    """
    plan = expected.join(staged, "GAME_DATE", "left").join(loaded, "GAME_DATE", "left")
    staged_n = F.coalesce(F.col("staged"), F.lit(0)).cast("bigint")
    action = F.coalesce(
        F.when(F.col("loaded").isNotNull() & (F.col("loaded") == F.col("expected")), F.lit("skip")),
        F.when(F.col("loaded").isNotNull() & (staged_n == F.col("loaded")), F.lit("skip")),
        F.lit("reload"),
    )
    return plan.select(
        "GAME_DATE",
        F.col("expected").cast("bigint"),
        staged_n.alias("staged"),
        F.col("loaded").cast("bigint"),
        action.alias("action"),
    )


def detail_counts(details: DataFrame) -> DataFrame:
    """Distinct staged detail rows per game date (the text of GAME_DATE before 'T')."""
    keys = details.select(
        F.to_date(F.substring_index("GAME_DATE", "T", 1)).alias("GAME_DATE"), "GAME_ID", "PLAYER_ID"
    ).distinct()
    return keys.groupBy("GAME_DATE").agg(F.count(F.lit(1)).alias("staged"))


# Expected results as DuckDB SQL over the landed tables.

_LATEST_DOCS_SQL = (
    "SELECT * FROM box_score_docs QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC) = 1"
)

STAGED_BOX_ROWS_PER_DATE_SQL = f"""
WITH d AS ({_LATEST_DOCS_SQL}),
v AS (SELECT game_date, try(json(body)) AS j FROM d),
c AS (SELECT game_date, coalesce(json_array_length(j, '$.PlayerStats'), 0) AS p,
             coalesce(json_array_length(j, '$.TeamStats'), 0) AS t FROM v WHERE j IS NOT NULL)
SELECT * FROM (
  SELECT game_date, 'player' AS entity, CAST(sum(p) AS BIGINT) AS rows FROM c GROUP BY game_date UNION ALL
  SELECT game_date, 'team' AS entity, CAST(sum(t) AS BIGINT) AS rows FROM c GROUP BY game_date)
WHERE rows > 0
"""

DETAIL_REPAIR_PLAN_SQL = f"""
WITH cur AS ({CURRENT_PLAYER_ROWS_SQL}),
e AS (SELECT GAME_DATE, count(*) AS expected FROM cur GROUP BY GAME_DATE),
s AS (SELECT CAST(split_part(GAME_DATE, 'T', 1) AS DATE) AS GAME_DATE, count(*) AS staged
      FROM (SELECT DISTINCT * FROM player_detail_logs) GROUP BY 1)
SELECT e.GAME_DATE, CAST(e.expected AS BIGINT) AS expected, CAST(coalesce(s.staged, 0) AS BIGINT) AS staged,
       CAST(NULL AS BIGINT) AS loaded, 'reload' AS action
FROM e LEFT JOIN s ON e.GAME_DATE = s.GAME_DATE
"""


def _typed_field_sql(field: str, kind: str) -> str:
    path = f"'$.\"{field}\"'"
    if kind == "bigint":
        return (
            f"CASE WHEN json_type(rec, {path}) IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(rec, {path}) AS BIGINT) END AS {field}"
        )
    if kind == "double":
        return (
            f"CASE WHEN json_type(rec, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string(rec, {path}) AS DOUBLE) END AS {field}"
        )
    return f"CASE WHEN json_type(rec, {path}) = 'VARCHAR' THEN json_extract_string(rec, {path}) END AS {field}"


def box_records_sql(result_set: str) -> str:
    """DuckDB SQL of ``payloads.records`` over every landed document."""
    schema, _ = BOX_RESULT_SETS[result_set]
    fields = ",\n       ".join(_typed_field_sql(f.name, f.dataType.simpleString()) for f in schema.fields)
    return f"""
WITH r AS (SELECT season, game_date, game_id AS landed_game_id, fetched_at,
                  unnest(json_extract(body, '$.{result_set}[*]')) AS rec
           FROM box_score_docs WHERE json_valid(body))
SELECT season, game_date, landed_game_id, fetched_at,
       {fields}
FROM r
"""


BOX_SCORE_PLAYER_RECORDS_SQL = box_records_sql("PlayerStats")
BOX_SCORE_TEAM_RECORDS_SQL = box_records_sql("TeamStats")


def violations_sql(source: str = "box_score_docs", result_sets: tuple[str, ...] = tuple(BOX_RESULT_SETS)) -> str:
    """DuckDB SQL of ``payloads.violations`` over the documents of relation ``source``."""
    parts = ["SELECT game_id, fetched_at, NULL AS result_set, NULL AS field, 'malformed' AS problem "
             f"FROM {source} WHERE NOT json_valid(body)"]
    for rs in result_sets:
        schema, required = BOX_RESULT_SETS[rs]
        known = ", ".join(f"'{f.name}'" for f in schema.fields)
        numeric = ", ".join(
            f"'{f.name}'" for f in schema.fields if f.dataType.simpleString() in ("bigint", "double")
        )
        recs = (
            f"(SELECT game_id, fetched_at, unnest(json_extract(body, '$.{rs}[*]')) AS rec "
            f"FROM {source} WHERE json_valid(body))"
        )
        keyed = f"(SELECT game_id, fetched_at, rec, unnest(json_keys(rec)) AS k FROM {recs})"
        parts.append(
            f"SELECT game_id, fetched_at, '{rs}', k, 'unknown_field' FROM {keyed} WHERE k NOT IN ({known})"
        )
        parts.append(
            f"SELECT game_id, fetched_at, '{rs}', k, 'bad_value' FROM {keyed} WHERE k IN ({numeric}) "
            f"AND json_type(rec, '$.\"' || k || '\"') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"
        )
        for name in required:
            parts.append(
                f"SELECT game_id, fetched_at, '{rs}', '{name}', 'missing_required' FROM {recs} "
                f"WHERE coalesce(json_type(rec, '$.{name}'), 'NULL') = 'NULL'"
            )
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


BOX_SCORE_DOC_VIOLATIONS_SQL = violations_sql()

BOX_SCORE_MINUTES_PARSE_SQL = f"""
WITH d AS ({_LATEST_DOCS_SQL}),
r AS (SELECT unnest(json_extract(body, '$.PlayerStats[*]')) AS rec FROM d WHERE json_valid(body)),
m AS (SELECT json_extract_string(rec, '$.GAME_ID') AS GAME_ID,
             CASE WHEN json_type(rec, '$.PLAYER_ID') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract_string(rec, '$.PLAYER_ID') AS BIGINT) END AS PLAYER_ID,
             json_extract_string(rec, '$.MIN') AS MIN FROM r)
SELECT GAME_ID, PLAYER_ID, MIN,
       CASE WHEN regexp_matches(MIN, '^\\s*[0-9]+:[0-5][0-9]\\s*$')
            THEN CAST(regexp_extract(MIN, '([0-9]+):([0-5][0-9])', 1) AS BIGINT) * 60
               + CAST(regexp_extract(MIN, '([0-9]+):([0-5][0-9])', 2) AS BIGINT) END AS seconds,
       MIN IS NULL OR regexp_matches(MIN, '^\\s*$') OR regexp_matches(MIN, '^\\s*[0-9]+:[0-5][0-9]\\s*$') AS readable
FROM m
"""


def sync_box_scores_sql(result_set: str) -> str:
    """DuckDB SQL of the table a box-score sync leaves: valid dates of the latest documents."""
    schema, _ = BOX_RESULT_SETS[result_set]
    fields = ",\n       ".join(_typed_field_sql(f.name, f.dataType.simpleString()) for f in schema.fields)
    return f"""
WITH g AS (SELECT DISTINCT GAME_ID, GAME_DATE FROM team_game_logs WHERE GAME_DATE >= DATE '1996-10-01'),
d AS ({_LATEST_DOCS_SQL}),
c AS (SELECT d.*, g.GAME_DATE AS index_date FROM d JOIN g ON d.game_id = g.GAME_ID),
v AS ({violations_sql("c", (result_set,))}),
bad AS (SELECT DISTINCT c.index_date FROM c JOIN v ON c.game_id = v.game_id AND c.fetched_at = v.fetched_at),
good AS (SELECT * FROM c WHERE index_date NOT IN (SELECT index_date FROM bad)),
r AS (SELECT index_date, unnest(json_extract(body, '$.{result_set}[*]')) AS rec FROM good WHERE json_valid(body))
SELECT {fields},
       index_date AS _GAME_DATE, CASE WHEN year(index_date) < 2000 THEN 'B2000' ELSE 'A2000' END AS era
FROM r
"""


SYNC_PLAYER_BOX_SCORES_SQL = sync_box_scores_sql("PlayerStats")
SYNC_TEAM_BOX_SCORES_SQL = sync_box_scores_sql("TeamStats")

BOX_SCORE_SYNC_PLAN_SQL = f"""
WITH g AS (SELECT DISTINCT GAME_ID, GAME_DATE FROM team_game_logs WHERE GAME_DATE >= DATE '1996-10-01'),
d AS ({_LATEST_DOCS_SQL}),
c AS (SELECT d.*, g.GAME_DATE AS index_date FROM d JOIN g ON d.game_id = g.GAME_ID),
s AS (SELECT index_date AS GAME_DATE,
             sum(coalesce(try(json_array_length(try(json(body)), '$.PlayerStats')), 0)) AS staged
      FROM c GROUP BY 1),
l AS (SELECT _GAME_DATE AS GAME_DATE, count(*) AS loaded_rows FROM ({SYNC_PLAYER_BOX_SCORES_SQL}) GROUP BY 1),
dates AS (SELECT DISTINCT GAME_DATE FROM g)
SELECT dates.GAME_DATE, CAST(coalesce(s.staged, 0) AS BIGINT) AS staged, CAST(l.loaded_rows AS BIGINT) AS loaded_rows,
       CASE WHEN coalesce(s.staged, 0) = 0 OR coalesce(s.staged, 0) = l.loaded_rows THEN 'skip'
            WHEN l.loaded_rows IS NULL THEN 'create' ELSE 'replace' END AS action
FROM dates LEFT JOIN s ON dates.GAME_DATE = s.GAME_DATE LEFT JOIN l ON dates.GAME_DATE = l.GAME_DATE
"""
