"""The discovery crawl as data: responses in, id pools and request plans out.

Every API call of a crawl is one row of ``api_responses``.  These operators
turn those rows into what the crawl decides: the items of each search page,
the type ids they carry, each run's id pool, how much each page added, where
searching stopped paying off, and which calls or detail fetches to make next.
Bodies are parsed as VARIANT where they are read, and only narrow columns are
shuffled.  Repeated calls (identical rows) change no minimum, maximum or distinct
count; elsewhere they are removed on their (run_id, call_seq) key after that.

Per-run running totals use the two-level ``running_total`` so a run holding a
large share of calls never sorts in one task; random draws are seeded hashes,
so they repeat whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from numisma.functions import json_values as J
from numisma.operators.ordering import number_rows, rank_within, running_total

SEARCH_KINDS = ["count", "page", "fallback"]
POOL_KINDS = ["page", "fallback"]

# Envelope keys that may hold the item list, in the order they are tried.
ENVELOPE_KEYS = ["types", "data", "results", "items"]

# Item fields that may hold the type id, in the order they are tried.
ID_FIELDS = ["id", "type_id", "typeId"]

# Search plan constants: years, keywords and letters searched in every run.
PLAN_YEARS = [2024, 2023, 2020, 2010, 2000, 1990, 1980, 1970, 1950, 1900, 1800, 1600, 100, 0]
PLAN_KEYWORDS = [
    "eagle", "king", "queen", "cent", "dollar", "franc", "penny", "crown", "sovereign", "rupee", "dinar",
    "lei", "lira", "real", "centavo", "rand", "yen", "won", "shilling", "imperial", "empire", "republic",
]
PLAN_LETTERS = list("abcdefghijklmnopqrstuvwxyz")
MAX_PLANNED_ISSUERS = 200

PAGE_SIZE = 100


def answered_calls(responses: DataFrame, kinds: list[str]) -> DataFrame:
    """Calls of the given kinds with status 200, and their parsed body ``v``.

    A repeated call has a row for every repeat; ``once`` removes them after the
    narrow columns are chosen, so no body is shuffled.  The one-row generator
    keeps filters on ``v`` above the parse, so each body is parsed once.
    """
    rows = responses.where(F.col("kind").isin(kinds) & (F.col("status") == 200))
    return rows.select("*", F.inline(F.array(F.struct(J.parse("body").alias("v")))))


def once(rows: DataFrame, *more_keys: str) -> DataFrame:
    """One row per call, or per call and further keys: identical repeats share run_id and call_seq."""
    return rows.dropDuplicates(["run_id", "call_seq", *more_keys])


def successful(v: Column | None = None) -> Column:
    """Status 200 and a truthy JSON body (``v`` is the parsed body, NULL unless status is 200)."""
    v = F.col("v") if v is None else v
    return F.coalesce(v.isNotNull() & J.truthy(v), F.lit(False))


def _items(v: Column) -> Column:
    envelope = F.coalesce(*[J.get(v, f"$.{k}", "array<variant>") for k in ENVELOPE_KEYS])
    return F.when(J.as_array(v).isNotNull(), J.as_array(v)).otherwise(envelope)


def unwrap(c: DataFrame) -> DataFrame:
    """One row per item of the successful calls: run_id, call_seq, kind, position, item (VARIANT)."""
    return c.where(successful()).select(
        "run_id", "call_seq", "kind", F.posexplode(_items(F.col("v"))).alias("position", "item")
    ).withColumn("position", F.col("position").cast("int"))


def _id_reading(x: Column) -> Column:
    """(truthy, integer) of one id field value."""
    return F.struct(J.truthy(x).alias("t"), J.lenient_int(x).alias("n"))


def item_type_ids(items: Column) -> Column:
    """Per item of an array of VARIANT items: struct(item, type_id).

    type_id is the first truthy of id, type_id, typeId read leniently as an
    integer, NULL when unreadable, 0, or the item is not an object.  The work is
    done in chained ``transform`` steps (look fields up once, read each once,
    then choose), so no lookup is repeated inside the nested conditions, and
    the results are computed before the items are exploded.
    """
    looked_up = F.transform(
        items,
        lambda x: F.struct(
            x.alias("item"), J.is_object(x).alias("obj"), *[J.get(x, f"$.{f}").alias(f"f{i}") for i, f in enumerate(ID_FIELDS)]
        ),
    )
    read = F.transform(
        looked_up,
        lambda y: F.struct(
            y["item"].alias("item"), y["obj"].alias("obj"),
            *[_id_reading(y[f"f{i}"]).alias(f"r{i}") for i in range(len(ID_FIELDS))],
        ),
    )

    def choose(z: Column) -> Column:
        chosen = F.coalesce(*[F.when(z[f"r{i}"]["t"], F.struct(z[f"r{i}"]["n"].alias("n"))) for i in range(len(ID_FIELDS))])
        value = chosen["n"]
        return F.struct(z["item"].alias("item"), F.when(z["obj"] & (value != 0), value).alias("type_id"))

    return F.transform(read, choose)


def unwrap_ids(c: DataFrame, require_truthy: bool = True) -> DataFrame:
    """The type id of each item of the calls: run_id, call_seq, position, type_id."""
    ok = successful() if require_truthy else F.col("v").isNotNull()
    return (
        c.where(ok)
        .select("run_id", "call_seq", F.posexplode(item_type_ids(_items(F.col("v")))).alias("position", "e"))
        .select("run_id", "call_seq", F.col("position").cast("int").alias("position"), "e.type_id")
    )


def envelope_items(responses: DataFrame) -> DataFrame:
    """Items of every successful search response, as JSON text."""
    items = unwrap(answered_calls(responses, SEARCH_KINDS))
    return once(items.withColumn("item", F.to_json("item")), "position")


def type_ids(responses: DataFrame) -> DataFrame:
    """The type id of every item of a successful search response (NULL when unreadable)."""
    ids = unwrap_ids(answered_calls(responses, SEARCH_KINDS))
    return once(ids.select("run_id", "call_seq", "position", "type_id"), "position")


def pool_hits(responses: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """(run_id, call_seq, type_id) for every readable id on status-200 page/fallback calls, repeats included."""
    items = unwrap_ids(answered_calls(responses, kinds or POOL_KINDS), require_truthy=False)
    return items.select("run_id", "call_seq", "type_id").where(F.col("type_id").isNotNull())


def id_pool(responses: DataFrame) -> DataFrame:
    """Per run, the distinct ids found on page and fallback calls, with the first call yielding each."""
    return pool_hits(responses).groupBy("run_id", "type_id").agg(F.min("call_seq").alias("first_call_seq"))


def approx_pool_size(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per run, a HyperLogLog++ estimate of the distinct pooled ids (relative error ``rsd``)."""
    return pool_hits(responses).groupBy("run_id").agg(
        F.approx_count_distinct("type_id", rsd).cast("double").alias("approx_ids")
    )


def issuer_codes(responses: DataFrame) -> DataFrame:
    """Issuer codes listed by each successful issuers call, duplicates kept."""
    c = answered_calls(responses, ["issuers"]).where(F.col("v").isNotNull())
    entries = F.when(J.as_array(F.col("v")).isNotNull(), J.as_array(F.col("v"))).otherwise(
        J.get(F.col("v"), "$.issuers", "array<variant>")
    )
    rows = c.select("run_id", "call_seq", F.posexplode(entries).alias("position", "e"))
    code = J.get(F.col("e"), "$.code")
    codes = rows.where(J.is_object(F.col("e")) & J.truthy(code)).select(
        "run_id", "call_seq", F.col("position").cast("int").alias("position"), J.text(code).alias("code")
    )
    return once(codes, "position")


def _draw(seed: int, *cols: Column | str) -> Column:
    """A seeded pseudo-random 63-bit draw from the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def page_plans(responses: DataFrame, seed: int = 0) -> DataFrame:
    """For each successful count call with a known, non-zero total: pages and one drawn page."""
    c = answered_calls(responses, ["count"]).where(successful())
    v = F.col("v")
    total = F.when(J.as_array(v).isNotNull(), F.size(J.as_array(v)).cast("bigint")).otherwise(
        F.when(J.is_object(v), J.lenient_int(J.get(v, "$.count")))
    )
    plans = once(c.select("run_id", "call_seq", total.alias("total"))).where(
        F.col("total").isNotNull() & (F.col("total") != 0)
    )
    pages = F.greatest(F.lit(1).cast("bigint"), F.ceil(F.col("total") / F.lit(PAGE_SIZE)).cast("bigint"))
    return plans.withColumn("pages", pages).withColumn(
        "page", (F.pmod(_draw(seed, "run_id", "call_seq"), F.col("pages")) + 1).cast("bigint")
    )


def _new_per_call(hits: DataFrame) -> DataFrame:
    """(run_id, call_seq, new_ids): ids a call yields that no earlier call of its run yielded."""
    firsts = hits.groupBy("run_id", "type_id").agg(F.min("call_seq").alias("call_seq"))
    return firsts.groupBy("run_id", "call_seq").agg(F.count(F.lit(1)).alias("new_ids"))


def discovery_yield(responses: DataFrame) -> DataFrame:
    """Per successful page or fallback call: ids new to its run, and the run's pool size so far."""
    ok_calls = once(answered_calls(responses, POOL_KINDS).where(successful()).select("run_id", "call_seq"))
    new = _new_per_call(pool_hits(responses))
    per_call = ok_calls.join(new, ["run_id", "call_seq"], "left").withColumn(
        "new_ids", F.coalesce(F.col("new_ids"), F.lit(0)).cast("bigint")
    )
    return running_total(per_call, ["run_id"], "call_seq", "new_ids", "pool_size").select(
        "run_id", "call_seq", "new_ids", F.col("pool_size").cast("bigint").alias("pool_size")
    )


def saturation_point(responses: DataFrame, patience: int = 40) -> DataFrame:
    """Per run, the first page call after which more than ``patience`` successive pages added nothing."""
    runs = responses.select("run_id").distinct()
    page_ok = once(answered_calls(responses, ["page"]).where(successful()).select("run_id", "call_seq"))
    new = _new_per_call(pool_hits(responses, ["page"]))
    pages = page_ok.join(new, ["run_id", "call_seq"], "left").withColumn(
        "productive", F.when(F.coalesce(F.col("new_ids"), F.lit(0)) > 0, 1).otherwise(0)
    ).withColumn("one", F.lit(1))
    ranked = running_total(pages, ["run_id"], "call_seq", "one", "k")
    marked = ranked.withColumn("prod_k", F.when(F.col("productive") == 1, F.col("k")).otherwise(F.lit(0)))
    streaks = running_total(marked, ["run_id"], "call_seq", "prod_k", "last_prod", how="max").withColumn(
        "streak", F.col("k") - F.col("last_prod")
    )
    made = once(responses.where(F.col("kind").isin("count", "page")).select("run_id", "call_seq"))
    made = running_total(made.withColumn("one", F.lit(1)), ["run_id"], "call_seq", "one", "calls_made").select("run_id", "call_seq", "calls_made")
    stops = (
        streaks.join(made, ["run_id", "call_seq"], "left")
        .where((F.col("streak") > patience) & (F.col("calls_made") > 40))
        .groupBy("run_id")
        .agg(F.min("call_seq").alias("stop_seq"))
    )
    return runs.join(stops, "run_id", "left").select("run_id", F.col("stop_seq").cast("bigint"))


FALLBACK_PAGE = r"^page=([0-9]+)$"


def top_up_pool(responses: DataFrame, low: int = 200, high: int = 1000) -> DataFrame:
    """Per run, the search pool topped up with fallback pages 1..20 when it holds fewer than ``low`` ids.

    Fallback calls are taken in ascending page, then call_seq; taking stops
    after the first call whose additions bring the pool above ``high``.
    """
    search = pool_hits(responses, ["page"]).select("run_id", "type_id").distinct()
    sizes = search.groupBy("run_id").agg(F.count(F.lit(1)).alias("size"))
    fb = pool_hits(responses, ["fallback"])
    fb_calls = once(
        answered_calls(responses, ["fallback"])
        .where(F.col("v").isNotNull())
        .withColumn("page", F.regexp_extract("request", FALLBACK_PAGE, 1).try_cast("int"))
        .where(F.col("page").between(1, 20))
        .select("run_id", "call_seq", "page")
    )
    small = fb_calls.select("run_id").distinct().join(sizes, "run_id", "left").where(
        F.coalesce(F.col("size"), F.lit(0)) < low
    ).select("run_id", F.coalesce(F.col("size"), F.lit(0)).alias("size"))
    fb_hits = fb.join(fb_calls, ["run_id", "call_seq"], "inner").join(small.select("run_id"), "run_id", "left_semi")
    fb_new = fb_hits.join(search, ["run_id", "type_id"], "left_anti")
    first = fb_new.groupBy("run_id", "type_id").agg(F.min(F.struct("page", "call_seq")).alias("o"))
    per_call = first.groupBy("run_id", F.col("o.page").alias("page"), F.col("o.call_seq").alias("call_seq")).agg(
        F.count(F.lit(1)).alias("added")
    )
    taken_calls = fb_calls.join(small, "run_id", "inner").join(per_call, ["run_id", "page", "call_seq"], "left")
    w = Window.partitionBy("run_id").orderBy("page", "call_seq").rowsBetween(Window.unboundedPreceding, 0)
    cum = taken_calls.withColumn("pool", F.col("size") + F.sum(F.coalesce(F.col("added"), F.lit(0))).over(w))
    cutoff = cum.where(F.col("pool") > high).groupBy("run_id").agg(F.min(F.struct("page", "call_seq")).alias("cut"))
    kept = first.join(cutoff, "run_id", "left").where(F.col("cut").isNull() | (F.col("o") <= F.col("cut")))
    return search.select("run_id", "type_id", F.lit("search").alias("source")).unionByName(
        kept.select("run_id", "type_id", F.lit("fallback").alias("source"))
    )


def search_plan(responses: DataFrame, seed: int = 0) -> DataFrame:
    """Per run, the shuffled search calls: fixed years, keywords and letters, plus sampled issuer codes."""
    runs = responses.select("run_id").distinct()
    fixed = (
        [("year", str(y)) for y in PLAN_YEARS]
        + [("q", k) for k in PLAN_KEYWORDS]
        + [("q", letter) for letter in PLAN_LETTERS]
    )
    fixed_rows = runs.select(
        "run_id",
        F.posexplode(F.array(*[F.struct(F.lit(s).alias("strategy"), F.lit(v).alias("value")) for s, v in fixed])).alias(
            "entry", "r"
        ),
    ).select("run_id", "entry", "r.strategy", "r.value")
    first_call = (
        answered_calls(responses, ["issuers"])
        .where(F.col("v").isNotNull())
        .groupBy("run_id")
        .agg(F.min("call_seq").alias("call_seq"))
    )
    codes = issuer_codes(responses).join(first_call, ["run_id", "call_seq"], "left_semi")
    pick = Window.partitionBy("run_id").orderBy(_draw(seed, "run_id", "position"), "position")
    sampled = (
        codes.withColumn("_r", F.row_number().over(pick))
        .where(F.col("_r") <= MAX_PLANNED_ISSUERS)
        .select("run_id", (F.col("position") + len(fixed)).alias("entry"), F.lit("issuer").alias("strategy"), F.col("code").alias("value"))
    )
    rows = fixed_rows.unionByName(sampled)
    order = Window.partitionBy("run_id").orderBy(_draw(seed + 1, "run_id", "entry"), "entry")
    return rows.withColumn("position", F.row_number().over(order).cast("int")).select(
        "run_id", "position", "strategy", "value"
    )


# File names that name a saved type id: unsigned digits, or optionally signed digits.
SAVED_DIGITS_PATH = r"^type_([0-9]+)\.json$"
SAVED_SIGNED_PATH = r"^type_([+-]?[0-9]+)\.json$"


def saved_first_landing(type_files: DataFrame, signed: bool = False) -> DataFrame:
    """(type_id, first_landed_at) for landed paths of the form type_<digits>.json (sign allowed if ``signed``)."""
    pattern = SAVED_SIGNED_PATH if signed else SAVED_DIGITS_PATH
    return (
        type_files.where(F.col("path").rlike(pattern))
        .select(F.regexp_extract("path", pattern, 1).try_cast("bigint").alias("type_id"), "landed_at")
        .where(F.col("type_id").isNotNull())
        .groupBy("type_id")
        .agg(F.min("landed_at").alias("first_landed_at"))
    )


def run_starts(responses: DataFrame) -> DataFrame:
    return responses.groupBy("run_id").agg(F.min("called_at").alias("run_start"))


def pending_ids(responses: DataFrame, type_files: DataFrame, signed: bool = True) -> DataFrame:
    """Per run, pooled ids with no landed document before the run's first call.

    ``signed`` chooses which file names count as saved: any optionally signed
    digit run (as for the saved-id listing), or unsigned digits only (as the
    detail planner and run statistics read them).
    """
    pool = id_pool(responses).join(run_starts(responses), "run_id")
    saved = saved_first_landing(type_files, signed)
    joined = pool.join(saved, "type_id", "left")
    return joined.where(F.col("first_landed_at").isNull() | (F.col("first_landed_at") >= F.col("run_start"))).select(
        "run_id", "type_id"
    )


def detail_plan(
    responses: DataFrame, type_files: DataFrame, budget: int = 2000, target: int = 1800, seed: int = 0
) -> DataFrame:
    """Per run, n random distinct pending ids to fetch, n = max(0, min(pending, budget - used - 2, target))."""
    pend = pending_ids(responses, type_files, signed=False)
    used = (
        once(responses.where(F.col("kind").isin("issuers", "count", "page", "fallback")).select("run_id", "call_seq"))
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("used"))
    )
    counts = pend.groupBy("run_id").agg(F.count(F.lit(1)).alias("pending"))
    n = counts.join(used, "run_id", "left").select(
        "run_id",
        F.greatest(
            F.lit(0), F.least(F.col("pending"), F.lit(budget) - F.coalesce(F.col("used"), F.lit(0)) - 2, F.lit(target))
        ).alias("n"),
    )
    drawn = pend.withColumn("_draw", _draw(seed, "run_id", "type_id"))
    ranked = rank_within(drawn, ["run_id"], "_draw", "type_id", "fetch_order")
    return ranked.join(n, "run_id").where(F.col("fetch_order") <= F.col("n")).select(
        "run_id", "type_id", F.col("fetch_order").cast("int")
    )


def detail_hits(responses: DataFrame) -> DataFrame:
    """Usable detail calls, repeats included: status 200, truthy body, request a positive integer type id."""
    c = answered_calls(responses, ["detail"]).where(successful())
    req = F.col("request")
    tid = F.when(req.rlike(J.LENIENT_INT_TEXT), F.regexp_replace(req, r"[\s_]", "").try_cast("bigint"))
    return c.withColumn("type_id", tid).where(F.col("type_id") > 0).select(
        "type_id", "called_at", "run_id", "call_seq", "body"
    )


def newest_details(responses: DataFrame) -> DataFrame:
    """Per type id, the usable detail call with the greatest (called_at, run_id, call_seq), and its file name."""
    best = detail_hits(responses).groupBy("type_id").agg(
        F.max(F.struct("called_at", "run_id", "call_seq", "body")).alias("b")
    )
    return best.select("type_id", "b.*", F.concat(F.lit("type_"), "type_id", F.lit(".json")).alias("path"))


def landed_documents(responses: DataFrame) -> DataFrame:
    """One landed document per type id."""
    return newest_details(responses).select("path", "type_id", "body", "run_id", "call_seq")


def count_before(events: DataFrame, ts: str, probes: DataFrame, probe_ts: str, out: str) -> DataFrame:
    """For each probe row, how many ``events`` have ``ts`` strictly before the probe's ``probe_ts``.

    An exact range count with no cross join and no pairs: event timestamps are
    counted at three levels (day, second within the day, microsecond within the
    second), each level table also holds the probes' keys with count 0, and
    exclusive running sums give "events before this key" at every level.  A
    probe's count is the sum of its three lookups.  Every window is bounded by
    the time resolution (days in the span, 86,400 seconds in a day, 10^6
    microseconds in a second), however many events share a day.
    """
    def keys(c: str) -> list[Column]:
        us = F.unix_micros(F.col(c))
        return [
            F.floor(us / F.lit(86_400_000_000)).alias("_day"),
            F.floor(us / F.lit(1_000_000)).alias("_sec"),
            us.alias("_us"),
        ]

    ev = events.where(F.col(ts).isNotNull()).select(*keys(ts), F.lit(1).alias("_n"))
    pr = probes.select("*", *keys(probe_ts))
    zero = pr.select("_day", "_sec", "_us", F.lit(0).alias("_n"))
    both = ev.unionByName(zero)
    levels = [(["_day"], []), (["_day", "_sec"], ["_day"]), (["_day", "_sec", "_us"], ["_day", "_sec"])]
    out_df = pr
    for i, (key, part) in enumerate(levels):
        counts = both.groupBy(*key).agg(F.sum("_n").alias("_c"))
        w = Window.partitionBy(*part).orderBy(key[-1]).rowsBetween(Window.unboundedPreceding, -1)
        prefix = counts.select(*key, F.coalesce(F.sum("_c").over(w), F.lit(0)).alias(f"_p{i}"))
        out_df = out_df.join(prefix, key, "left")
    total = sum((F.coalesce(F.col(f"_p{i}"), F.lit(0)) for i in range(len(levels))), F.lit(0))
    return out_df.withColumn(out, total.cast("bigint")).drop("_day", "_sec", "_us", "_p0", "_p1", "_p2")


def run_stats(responses: DataFrame, type_files: DataFrame) -> DataFrame:
    """Per run: calls, successful calls, pooled, saved-before-start, pending ids, and detail documents landed."""
    c = once(responses.select("run_id", "call_seq", "status", "called_at"))
    base = c.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("status") == 200, 1)).alias("ok_calls"),
        F.min("called_at").alias("run_start"),
    )
    pooled = id_pool(responses).groupBy("run_id").agg(F.count(F.lit(1)).alias("pooled_ids"))
    pending = pending_ids(responses, type_files, signed=False).groupBy("run_id").agg(F.count(F.lit(1)).alias("pending_ids"))
    details = detail_hits(responses).groupBy("run_id").agg(F.countDistinct("type_id").alias("details_landed"))
    saved = count_before(saved_first_landing(type_files), "first_landed_at", base.select("run_id", "run_start"), "run_start", "saved_ids")
    out = base.join(pooled, "run_id", "left").join(pending, "run_id", "left").join(details, "run_id", "left").join(
        saved.select("run_id", "saved_ids"), "run_id", "left"
    )
    return out.select(
        "run_id",
        *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in
          ("calls", "ok_calls", "pooled_ids", "saved_ids", "pending_ids", "details_landed")],
    )


def sample_ids(ids: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Exactly min(n, rows) distinct ids drawn uniformly without replacement, numbered 1..m by draw."""
    drawn = number_rows(ids.select("type_id").distinct(), [_draw(seed, "type_id"), "type_id"], "_place").where(F.col("_place") <= n)
    return number_rows(drawn.drop("_place"), [_draw(seed + 1, "type_id"), "type_id"], "draw").select("type_id", "draw")
