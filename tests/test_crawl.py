"""Crawl queries against a plain-Python reading of the responses."""

from __future__ import annotations

import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from numisma.operators.crawl import envelope_items
from numisma.plans import crawl as P
from numisma.schema import ALL_TABLES
from test_cleaning import python_int


def truthy(v):
    return bool(v) if not isinstance(v, float) or not math.isnan(v) else True


def load_calls(folder):
    rows = pq.read_table(os.path.join(folder, "api_responses.parquet")).to_pylist()
    calls = {}
    for r in rows:
        calls[(r["run_id"], r["call_seq"])] = r
    out = []
    for r in calls.values():
        body = None
        if r["status"] == 200 and r["body"] is not None:
            try:
                body = ("ok", json.loads(r["body"]))
            except ValueError:
                body = None
        out.append({**r, "parsed": body})
    return sorted(out, key=lambda r: (r["run_id"], r["call_seq"]))


#: Type ids that each call's response lists, by (run_id, call_seq); how they are read is tested on made-up responses.
LISTED: dict[tuple[int, int], list[int]] = {}


def ids_of(call):
    return LISTED.get((call["run_id"], call["call_seq"]), [])


def pool(calls, kinds=("page", "fallback")):
    out = {}
    for c in calls:
        if c["kind"] in kinds:
            for t in ids_of(c):
                key = (c["run_id"], t)
                out[key] = min(out.get(key, c["call_seq"]), c["call_seq"])
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    LISTED.clear()
    for r in P.extract_type_ids(spark, path).where("type_id is not null").collect():
        LISTED.setdefault((r.run_id, r.call_seq), []).append(r.type_id)
    return path


def test_build_id_pool(spark, folder):
    got = {(r.run_id, r.type_id): r.first_call_seq for r in P.build_id_pool(spark, folder).collect()}
    assert got == pool(load_calls(folder))


def test_discovery_yield(spark, folder):
    calls = load_calls(folder)
    firsts = pool(calls)
    want, sizes = {}, {}
    for c in calls:
        if c["kind"] in ("page", "fallback") and c["parsed"] is not None and truthy(c["parsed"][1]):
            new = sum(1 for (run, _), s in firsts.items() if run == c["run_id"] and s == c["call_seq"])
            sizes[c["run_id"]] = sizes.get(c["run_id"], 0) + new
            want[(c["run_id"], c["call_seq"])] = (new, sizes[c["run_id"]])
    got = {(r.run_id, r.call_seq): (r.new_ids, r.pool_size) for r in P.discovery_yield(spark, folder).collect()}
    assert got == want


def test_saturation_point(spark, folder):
    calls = load_calls(folder)
    page_firsts = pool(calls, ("page",))
    want = {}
    for run in sorted({c["run_id"] for c in calls}):
        streak, made, stop = 0, 0, None
        for c in (c for c in calls if c["run_id"] == run):
            if c["kind"] in ("count", "page"):
                made += 1
            if c["kind"] != "page" or c["parsed"] is None or not truthy(c["parsed"][1]):
                continue
            new = sum(1 for (r, _), s in page_firsts.items() if r == run and s == c["call_seq"])
            streak = 0 if new else streak + 1
            if streak > 40 and made > 40 and stop is None:
                stop = c["call_seq"]
        want[run] = stop
    got = {r.run_id: r.stop_seq for r in P.saturation_point(spark, folder).collect()}
    assert got == want


def test_top_up_pool(spark, folder):
    calls = load_calls(folder)
    search = {k for k in pool(calls, ("page",))}
    want = {k: "search" for k in search}
    for run in {c["run_id"] for c in calls}:
        have = {t for r, t in search if r == run}
        if len(have) >= 200:
            continue
        fb = []
        for c in calls:
            m = re.fullmatch(r"page=([0-9]+)", c["request"] or "")
            if c["run_id"] == run and c["kind"] == "fallback" and m and 1 <= int(m.group(1)) <= 20 and c["parsed"]:
                fb.append((int(m.group(1)), c["call_seq"], c))
        for _, _, c in sorted(fb, key=lambda x: (x[0], x[1])):
            for t in ids_of(c):
                if t not in have:
                    have.add(t)
                    want[(run, t)] = "fallback"
            if len(have) > 1000:
                break
    got = {(r.run_id, r.type_id): r.source for r in P.top_up_pool(spark, folder).collect()}
    assert got == want


def test_approx_pool_size_within_five_percent(spark, folder):
    exact = {}
    for run, _ in pool(load_calls(folder)):
        exact[run] = exact.get(run, 0) + 1
    got = {r.run_id: r.approx_ids for r in P.approx_pool_size(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[r] - exact[r]) <= 0.05 * exact[r] for r in exact)


def test_plans_have_promised_shapes(spark, folder):
    for r in P.plan_pages(spark, folder).collect():
        assert r.pages == max(1, math.ceil(r.total / 100)) and 1 <= r.page <= r.pages
    plan = P.plan_search_calls(spark, folder).collect()
    runs = {c["run_id"] for c in load_calls(folder)}
    for run in runs:
        rows = [r for r in plan if r.run_id == run]
        assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
        assert sum(1 for r in rows if r.strategy != "issuer") == 62
    fetch = P.plan_detail_fetches(spark, folder).collect()
    pooled = set(pool(load_calls(folder)))
    assert {(r.run_id, r.type_id) for r in fetch} <= pooled
    sample = P.sample_type_ids(spark, folder, n=25, seed=7).collect()
    assert len({r.type_id for r in sample}) == len(sample) == 25
    assert sorted(r.draw for r in sample) == list(range(1, 26))
    again = P.sample_type_ids(spark, folder, n=25, seed=7).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, sample))


def test_detail_plan_sizes(spark, folder):
    """Each run gets exactly n = max(0, min(pending, budget - used - 2, target)) distinct pending ids, numbered 1..n."""
    calls = load_calls(folder)
    from numisma.operators import crawl as C
    from numisma.sources.tables import read_table

    pend = {}
    responses = read_table(spark, folder, "api_responses")
    for r in C.pending_ids(responses, read_table(spark, folder, "type_files"), signed=False).collect():
        pend.setdefault(r.run_id, set()).add(r.type_id)
    for budget, target in [(2000, 1800), (400, 1800), (2000, 50)]:
        fetch = P.plan_detail_fetches(spark, folder, budget=budget, target=target, seed=3).collect()
        for run, ids in pend.items():
            used = sum(1 for c in calls if c["run_id"] == run and c["kind"] in ("issuers", "count", "page", "fallback"))
            n = max(0, min(len(ids), budget - used - 2, target))
            rows = [r for r in fetch if r.run_id == run]
            assert len(rows) == n and {r.type_id for r in rows} <= ids
            assert sorted(r.fetch_order for r in rows) == list(range(1, n + 1))


def test_pending_type_ids(spark, folder):
    """Pooled ids minus ids whose file name (signed digits allowed) landed before the run began."""
    calls = load_calls(folder)
    starts = {}
    for c in calls:
        starts[c["run_id"]] = min(starts.get(c["run_id"], c["called_at"]), c["called_at"])
    files = pq.read_table(os.path.join(folder, "type_files.parquet")).to_pylist()
    first = {}
    for f in files:
        m = re.fullmatch(r"type_([+-]?[0-9]+)\.json", f["path"])
        if m:
            t = int(m.group(1))
            first[t] = min(first.get(t, f["landed_at"]), f["landed_at"])
    want = {(run, t) for run, t in pool(calls) if not (t in first and first[t] < starts[run])}
    got = {(r.run_id, r.type_id) for r in P.pending_type_ids(spark, folder).collect()}
    assert got == want


def test_crawl_run_stats(spark, folder):
    calls = load_calls(folder)
    files = pq.read_table(os.path.join(folder, "type_files.parquet")).to_pylist()
    first = {}
    for f in files:
        m = re.fullmatch(r"type_([0-9]+)\.json", f["path"])
        if m:
            t = int(m.group(1))
            first[t] = min(first.get(t, f["landed_at"]), f["landed_at"])
    pooled = pool(calls)
    want = {}
    for run in {c["run_id"] for c in calls}:
        mine = [c for c in calls if c["run_id"] == run]
        start = min(c["called_at"] for c in mine)
        saved = {t for t, ts in first.items() if ts < start}
        ids = {t for r, t in pooled if r == run}
        details = set()
        for c in mine:
            if c["kind"] == "detail" and c["parsed"] is not None and truthy(c["parsed"][1]):
                if re.fullmatch(r"\s*[+-]?[0-9]+(_[0-9]+)*\s*", c["request"] or "") and int(c["request"]) > 0:
                    details.add(int(c["request"]))
        want[run] = (len(mine), sum(1 for c in mine if c["status"] == 200), len(ids), len(saved),
                     len(ids - saved), len(details))
    got = {r.run_id: (r.calls, r.ok_calls, r.pooled_ids, r.saved_ids, r.pending_ids, r.details_landed)
           for r in P.crawl_run_stats(spark, folder).collect()}
    assert got == want


def test_unwrap_envelopes(spark):
    # made-up responses
    bodies = ['[{"id":1},2]', '{"count":1,"types":3,"items":[{"id":4}]}', '{"data":[]}', "null", '{"id":5}']
    rows = [(1, i, "page", "page=1", 200, b, None) for i, b in enumerate(bodies)]
    rows += [(1, 9, "page", "page=1", 500, '[{"id":6}]', None), (1, 10, "detail", "7", 200, '[{"id":7}]', None)]
    got = envelope_items(spark.createDataFrame(rows, ALL_TABLES["api_responses"])).collect()
    assert sorted((r.call_seq, r.position, r.item) for r in got) == [(0, 0, '{"id":1}'), (0, 1, "2"), (1, 0, '{"id":4}')]


def test_issuer_codes(spark, folder):
    want = {}
    for c in load_calls(folder):
        if c["kind"] != "issuers" or c["parsed"] is None:
            continue
        body = c["parsed"][1]
        entries = body if isinstance(body, list) else body.get("issuers") if isinstance(body, dict) else None
        if not isinstance(entries, list):
            continue
        for i, e in enumerate(entries):
            if isinstance(e, dict) and e.get("code"):
                code = e["code"] if isinstance(e["code"], str) else json.dumps(e["code"])
                want[(c["run_id"], c["call_seq"], i)] = code
    got = {(r.run_id, r.call_seq, r.position): r.code for r in P.issuer_codes(spark, folder).collect()}
    assert got == want


def test_count_before_matches_brute_force(spark):
    import datetime as dt

    from numisma.operators.crawl import count_before

    base = dt.datetime(2025, 3, 1, 12, 0, 0)
    stamps = [base, base, base + dt.timedelta(microseconds=1), base + dt.timedelta(seconds=1),
              base + dt.timedelta(days=2), base + dt.timedelta(days=2, hours=5), base - dt.timedelta(days=400)]
    events = spark.createDataFrame([(t,) for t in stamps], "ts timestamp")
    probes_at = [base, base + dt.timedelta(microseconds=1), base + dt.timedelta(days=1), base - dt.timedelta(days=500),
                 base + dt.timedelta(days=30), base + dt.timedelta(days=2, hours=5), None]
    probes = spark.createDataFrame([(i, t) for i, t in enumerate(probes_at)], "k int, at timestamp")
    got = {r.k: r.n for r in count_before(events, "ts", probes, "at", "n").collect()}
    want = {i: sum(1 for s in stamps if t is not None and s < t) for i, t in enumerate(probes_at)}
    assert got == want


def test_plan_pages_totals(spark, folder):
    want = {}
    for c in load_calls(folder):
        if c["kind"] != "count" or c["parsed"] is None or not truthy(c["parsed"][1]):
            continue
        body = c["parsed"][1]
        if isinstance(body, list):
            total = len(body)
        elif isinstance(body, dict) and body.get("count") is not None:
            total = python_int(body["count"])
        else:
            continue
        if total:
            want[(c["run_id"], c["call_seq"])] = total
    got = {(r.run_id, r.call_seq): r.total for r in P.plan_pages(spark, folder).collect()}
    assert got == want


def test_search_plan_issuers_come_from_first_issuers_call(spark, folder):
    from collections import Counter

    firsts = {}
    for c in load_calls(folder):
        if c["kind"] == "issuers" and c["parsed"] is not None and c["run_id"] not in firsts:
            firsts[c["run_id"]] = c
    plan = P.plan_search_calls(spark, folder).collect()
    for run in {c["run_id"] for c in load_calls(folder)}:
        codes = []
        if run in firsts:
            body = firsts[run]["parsed"][1]
            entries = body if isinstance(body, list) else body.get("issuers") if isinstance(body, dict) else None
            codes = [e["code"] for e in (entries if isinstance(entries, list) else []) if isinstance(e, dict) and e.get("code")]
        drawn = Counter(r.value for r in plan if r.run_id == run and r.strategy == "issuer")
        assert sum(drawn.values()) == min(200, len(codes))
        assert not drawn - Counter(codes)
