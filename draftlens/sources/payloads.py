"""Landed JSON payloads: scan, validate, split into sections and unpack.

A payload row is ``file_name, endpoint, league_id, fetched_at, body``, where
``body`` is the raw text a request returned. Bodies are parsed once into
Spark's VARIANT type (``try_parse_json``), which keeps every nested value
with its JSON type and yields null for text that is not JSON at all (an
HTML error page, a body cut short). Everything below is a column
expression or a generator over that parsed value, so each payload is
handled inside its own task and nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The top-level key each endpoint's payload must hold to be accepted.
REQUIRED_KEYS = {
    "league/element-status": "element_status",
    "draft/league/trades": "trades",
    "pl/event-status": "status",
    "game": "current_event",
    "bootstrap-static": "elements",
    "event/live": "elements",
    "element-summary": "fixtures",
    "entry/history": "history",
}

# The same for the documents of a full crawl of leagues and their squads.
CRAWL_KEYS = REQUIRED_KEYS | {
    "league/details": "league",
    "draft/league/transactions": "transactions",
    "draft/choices": "choices",
    "entry/event": "picks",
}

# Typed layouts of the sections that become tables.
ELEMENT_STATUS_TYPE = (
    "array<struct<element bigint, owner bigint, status string, in_accepted_trade boolean>>"
)
TRADES_TYPE = (
    "array<struct<id bigint, offered_entry bigint, received_entry bigint, state string, "
    "offer_time string, response_time string, "
    "tradeitems array<struct<element_in bigint, element_out bigint>>>>"
)


def parsed(payloads: DataFrame) -> DataFrame:
    """Add ``_v``, the body as a VARIANT (null when it is not JSON), and
    ``_top``, its top-level members as a map (null unless it is an object).

    The parser stops after the first value, so the body is parsed as a member
    of an object: text after it makes the whole invalid or adds members.
    Payloads that have ``_v`` already, as read back from a written table, aren't
    parsed again.
    """
    if "_v" in payloads.columns:
        return payloads.withColumn("_top", F.try_variant_get("_v", "$", "map<string,variant>"))
    whole = F.try_parse_json(F.concat(F.lit('{"body":'), "body", F.lit(',"end":0}')))
    members = F.map_keys(F.try_variant_get("_whole", "$", "map<string,variant>"))
    v = F.when(F.array_size(members) == 2, F.try_variant_get("_whole", "$.body", "variant"))
    return payloads.withColumn("_whole", whole).withColumn("_v", v).drop("_whole").withColumn(
        "_top", F.try_variant_get(F.col("_v"), "$", "map<string,variant>")
    )


def required_key(keys: dict[str, str] = REQUIRED_KEYS) -> Column:
    expr = None
    for name, key in keys.items():
        expr = (F.when if expr is None else expr.when)(F.col("endpoint") == F.lit(name), F.lit(key))
    return expr


def is_object() -> Column:
    return F.col("_top").isNotNull()


def is_accepted(keys: dict[str, str] = REQUIRED_KEYS) -> Column:
    """Body is a JSON object holding its endpoint's required key (case-sensitive)."""
    key = required_key(keys)
    return F.coalesce(is_object() & F.array_contains(F.map_keys("_top"), key), F.lit(False))


def scan_payloads(payloads: DataFrame) -> DataFrame:
    """Typed view of every payload: whether it is an object, its keys and its size."""
    p = parsed(payloads)
    return p.select(
        "file_name", "endpoint", "league_id", "fetched_at",
        is_object().alias("is_object"),
        F.when(is_object(), F.array_sort(F.map_keys("_top"))).alias("top_keys"),
        F.char_length("body").cast("long").alias("body_chars"),
    )


def split_payloads(payloads: DataFrame, keys: dict[str, str] = REQUIRED_KEYS) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): accepted keep their parsed body; rejected carry a reason.

    A rejected payload is 'not_object' when its body is not a JSON object
    and 'missing_key' otherwise, as is any payload of an endpoint without a
    required key. Rejects go to their own frame; they never
    stand in for an earlier payload and never reach an unpacked table.
    """
    p = parsed(payloads).withColumn("_ok", is_accepted(keys))
    accepted = p.where(F.col("_ok")).drop("_ok")
    rejected = p.where(~F.col("_ok")).select(
        "file_name", "endpoint", "league_id", "fetched_at", "body",
        F.when(is_object() | required_key(keys).isNull(), F.lit("missing_key")).otherwise(F.lit("not_object")).alias("reason"),
    )
    return accepted, rejected


def unpack_sections(payloads: DataFrame) -> DataFrame:
    """How each object payload splits into tables: one per list or object section.

    A list section gives as many rows as it has items, an object section
    one row; scalar members give no table. The table is named after the
    endpoint's last path segment and the section.
    """
    p = parsed(payloads).where(is_object())
    members = p.select(
        "file_name", "endpoint", F.explode("_top").alias("section", "_value")
    )
    as_list = F.try_variant_get(F.col("_value"), "$", "array<variant>")
    as_object = F.try_variant_get(F.col("_value"), "$", "map<string,variant>")
    shaped = members.select(
        "file_name", "section", "endpoint",
        F.when(as_list.isNotNull(), F.lit("list"))
        .when(as_object.isNotNull(), F.lit("object"))
        .alias("shape"),
        F.when(as_list.isNotNull(), F.size(as_list)).otherwise(F.lit(1)).cast("long").alias("rows"),
    )
    return shaped.where(F.col("shape").isNotNull()).select(
        "file_name", "section", "shape", "rows",
        F.concat(F.substring_index("endpoint", "/", -1), F.lit("_"), F.col("section")).alias("table_name"),
    )


def accepted_of(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Accepted payloads of one endpoint, parsed."""
    accepted, _ = split_payloads(payloads.where(F.col("endpoint") == F.lit(endpoint)))
    return accepted


def element_status_rows(payloads: DataFrame) -> DataFrame:
    """League player-status snapshots: one row per player per accepted snapshot."""
    snaps = accepted_of(payloads, "league/element-status")
    return snaps.select(
        "league_id", "fetched_at",
        F.inline(F.try_variant_get(F.col("_v"), "$.element_status", ELEMENT_STATUS_TYPE)),
    )


def trade_rows(payloads: DataFrame) -> DataFrame:
    """League trades from accepted payloads: one row per trade, items kept nested."""
    snaps = accepted_of(payloads, "draft/league/trades")
    return snaps.select(
        "league_id", "fetched_at",
        F.inline(F.try_variant_get(F.col("_v"), "$.trades", TRADES_TYPE)),
    )


def trade_item_rows(payloads: DataFrame) -> DataFrame:
    """One row per traded player pair with the offering and receiving entries."""
    trades = trade_rows(payloads)
    return trades.select(
        "league_id", F.col("id").alias("trade_id"), "offered_entry", "received_entry", "state",
        "offer_time", "response_time", F.inline("tradeitems"),
    )


def snapshot_rows(payloads: DataFrame) -> DataFrame:
    """Accepted game and event-status payloads, whole, with the game's current gameweek."""
    snaps, _ = split_payloads(payloads.where(F.col("endpoint").isin("game", "pl/event-status")))
    return snaps.select(
        "file_name", "endpoint", "fetched_at", "body",
        F.when(
            F.col("endpoint") == F.lit("game"),
            F.try_variant_get(F.col("_v"), "$.current_event", "int"),
        ).alias("current_event"),
    )


def _items(accepted: DataFrame, section: str) -> DataFrame:
    """Items of a list section (or the one object of an object section) as variants."""
    value = F.col("_top").getItem(section)
    as_list = F.try_variant_get(value, "$", "array<variant>")
    as_object = F.try_variant_get(value, "$", "map<string,variant>")
    items = F.when(as_list.isNotNull(), as_list).when(
        as_object.isNotNull(), F.array(value)
    )
    return accepted.select("*", F.lit(section).alias("section"), F.explode(items).alias("_item"))


def _with_key(item: Column, key: str, value: Column) -> Column:
    """The item object as JSON text, with ``key`` set to ``value`` (replacing any)."""
    members = F.try_variant_get(item, "$", "map<string,variant>")
    kept = F.map_filter(members, lambda k, v: k != F.lit(key))
    return F.to_json(
        F.map_concat(kept, F.create_map(F.lit(key), F.parse_json(value.cast("string"))))
    )


def bootstrap_items(payloads: DataFrame) -> DataFrame:
    """Player, team and position items of accepted bootstrap payloads."""
    accepted = accepted_of(payloads, "bootstrap-static")
    parts = [_items(accepted, s) for s in ("elements", "teams", "element_types")]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "file_name", "section",
        F.try_variant_get(F.col("_item"), "$.id", "bigint").alias("id"),
        F.to_json("_item").alias("item"),
    )


def _keyed_items(payloads: DataFrame, endpoint: str, pattern: str, key: str,
                 sections: list[str], key_type: str = "bigint") -> DataFrame:
    accepted = accepted_of(payloads, endpoint).withColumn(
        key, F.regexp_extract("file_name", pattern, 1)
    ).where(F.col(key) != F.lit("")).withColumn(key, F.col(key).cast(key_type))
    parts = [_items(accepted, s) for s in sections]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        "file_name", "section", key, _with_key(F.col("_item"), key, F.col(key)).alias("item")
    )


def player_summary_items(payloads: DataFrame) -> DataFrame:
    """Every player's past matches and future fixtures, tagged with the player from the request."""
    return _keyed_items(
        payloads, "element-summary", r"^element-summary/(\d+)/", "element", ["history", "fixtures"]
    )


def manager_history_items(payloads: DataFrame) -> DataFrame:
    """Managers' weekly history items and profile (without the league list)."""
    accepted = accepted_of(payloads, "entry/history")
    entry_obj = F.try_variant_get(F.col("_top").getItem("entry"), "$", "map<string,variant>")
    without_leagues = F.to_json(F.map_filter(entry_obj, lambda k, v: k != F.lit("league_set")))
    accepted = accepted.withColumn(
        "_top",
        F.when(
            entry_obj.isNotNull(),
            F.map_concat(
                F.map_filter(F.col("_top"), lambda k, v: k != F.lit("entry")),
                F.create_map(F.lit("entry"), F.parse_json(without_leagues)),
            ),
        ).otherwise(F.col("_top")),
    )
    pattern = r"^entry/(\d+)/history/"
    tagged = accepted.withColumn("entry", F.regexp_extract("file_name", pattern, 1)).where(
        F.col("entry") != F.lit("")
    ).withColumn("entry", F.col("entry").cast("bigint"))
    parts = [_items(tagged, s) for s in ("history", "entry")]
    out = parts[0].unionByName(parts[1])
    return out.select(
        "file_name", "section", "entry",
        _with_key(F.col("_item"), "entry", F.col("entry")).alias("item"),
    )


def gameweek_fixture_items(payloads: DataFrame) -> DataFrame:
    """Fixtures of every landed live-gameweek payload, tagged with the gameweek."""
    out = _keyed_items(
        payloads, "event/live", r"^event/(\d+)/live/", "event", ["fixtures"], key_type="int"
    )
    return out.select("file_name", "event", "item")
