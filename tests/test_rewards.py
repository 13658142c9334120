"""The reward fold and every report built on it, against a plain-Python
fold over the same feeds."""

import random
import uuid
from collections import defaultdict

import pytest

from eventide.plans import orders
from tests.brute import parse_order, reward_trace
from tests.compare import assert_same, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    tables = f"{data_root}/{request.param}"
    return tables, reward_trace(tables)


def test_reward_trace(spark, case):
    tables, trace = case
    got = orders.reward_trace(spark, tables)
    assert_same(spark_rows(got), trace, got.columns)


def test_threshold_reward_job(spark, case):
    tables, trace = case
    got = orders.threshold_reward_job(spark, tables)
    assert_same(spark_rows(got), [t for t in trace if t["status"] == "rewarded"], got.columns)


def test_reward_audit_complements_rewards(spark, case):
    tables, trace = case
    got = orders.reward_audit(spark, tables)
    assert_same(spark_rows(got), [t for t in trace if t["status"] != "rewarded"], got.columns)


def test_reward_counts_per_user(spark, case):
    tables, trace = case
    per = {}
    for t in sorted(trace, key=lambda t: t["seq"]):
        if t["status"] == "rewarded":
            k = (t["category"], t["id"])
            n = per.get(k, {"rewards": 0})["rewards"]
            per[k] = dict(category=k[0], id=k[1], rewards=n + 1, last_reward_seq=t["seq"],
                          last_name=t["name"])
    got = orders.reward_counts_per_user(spark, tables)
    assert_same(spark_rows(got), list(per.values()), got.columns)


def test_open_spend_snapshot(spark, case):
    tables, trace = case
    per = {}
    for t in sorted(trace, key=lambda t: t["seq"]):
        k = (t["category"], t["id"])
        p = per.setdefault(k, dict(category=k[0], id=k[1], open_total=0.0, orders_since_reward=0,
                                   rewards=0, last_seq=None))
        p["last_seq"] = t["seq"]
        if t["status"] == "rewarded":
            p["rewards"] += 1
            p["orders_since_reward"] = 0
            p["open_total"] = 0.0
        else:
            p["orders_since_reward"] += 1
            p["open_total"] = t["total"]
    got = orders.open_spend_snapshot(spark, tables)
    assert_same(spark_rows(got), list(per.values()), got.columns)


def test_category_reward_summary(spark, case):
    tables, trace = case
    per = defaultdict(lambda: dict(valid_orders=0, users=set(), spend=0.0, rewards=0,
                                   rewarded_users=set(), no_rule_orders=0))
    for t in trace:
        p = per[t["category"]]
        p["valid_orders"] += 1
        p["users"].add(t["id"])
        p["spend"] += t["amount"]
        if t["status"] == "rewarded":
            p["rewards"] += 1
            p["rewarded_users"].add(t["id"])
        p["no_rule_orders"] += t["status"] == "no_rule"
    want = [dict(category=c, valid_orders=p["valid_orders"], users=len(p["users"]),
                 spend=p["spend"], rewards=p["rewards"], rewarded_users=len(p["rewarded_users"]),
                 no_rule_orders=p["no_rule_orders"]) for c, p in per.items()]
    got = orders.category_reward_summary(spark, tables)
    rows = spark_rows(got)
    for r in rows:  # sums of doubles depend on the order of addition
        r["spend"] = round(r["spend"], 4)
    for w in want:
        w["spend"] = round(w["spend"], 4)
    assert_same(rows, want, got.columns)


def test_rewards_per_rule_version(spark, case, data_root):
    import pandas as pd
    from tests.brute import parse_rule
    tables, trace = case
    rules = pd.read_parquet(f"{tables}/rule_feed.parquet").drop_duplicates("seq")
    want = {}
    for seq, line in zip(rules.seq, rules.line):
        r = parse_rule(line)
        if r:
            want[seq] = dict(category=r[0], rule_seq=seq, threshold=r[1], orders=0, rewards=0)
    for t in trace:
        if t["rule_seq"] is not None:
            want[t["rule_seq"]]["orders"] += 1
            want[t["rule_seq"]]["rewards"] += t["status"] == "rewarded"
    got = orders.rewards_per_rule_version(spark, tables)
    assert_same(spark_rows(got), list(want.values()), got.columns)


def test_reward_threshold_what_if(spark, case):
    tables, _ = case
    want = []
    for f in orders.WHAT_IF_FACTORS:
        per = defaultdict(lambda: [0, set()])
        for t in reward_trace(tables, f):
            per[t["category"]]
            if t["status"] == "rewarded":
                per[t["category"]][0] += 1
                per[t["category"]][1].add(t["id"])
        want += [dict(factor=f, category=c, rewards=n, rewarded_users=len(u))
                 for c, (n, u) in per.items()]
    got = orders.reward_threshold_what_if(spark, tables)
    assert_same(spark_rows(got), want, got.columns)


def test_interrupted_reward_job_goes_on(spark, case, monkeypatch, tmp_path):
    tables, trace = case
    work = f"{spark.conf.get('spark.checkpoint.dir')}/interrupted-{tmp_path.name}-{uuid.uuid4().hex}"
    with monkeypatch.context() as broken:
        broken.setattr(orders, "reward_trace_of", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            orders.threshold_reward_job(spark, tables, work)
    want = [t for t in trace if t["status"] == "rewarded"]
    for _ in range(2):  # the second run finds everything done
        got = orders.threshold_reward_job(spark, tables, work)
        assert_same(spark_rows(got), want, got.columns)
    steps = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(work).select("path").collect()
    assert len({tuple(r["path"].removeprefix("file:").split(tmp_path.name)[1].split("/")[1:3]) for r in steps}) == 2


def test_threshold_search_tries_every_threshold(spark):
    rng = random.Random(4)
    lines = [(i, f"u{rng.randrange(9)} n c{rng.randrange(3)} {rng.choice([1, 2, 3, -2])} {rng.randrange(40)}.5")
             for i in range(700)]
    tables = f"{spark.conf.get('spark.checkpoint.dir')}/search-{uuid.uuid4().hex}"
    spark.createDataFrame(lines, "seq long, line string").write.parquet(f"{tables}/order_feed.parquet")
    want = {}
    for c in ("c0", "c1", "c2"):
        own = [parse_order(line) for _, line in lines if line.split(" ")[2] == c]
        for limit in range(1, 3000):
            totals, rewards = {}, 0
            for user, _, _, amount in own:
                totals[user] = totals.get(user, 0.0) + amount
                if totals[user] >= limit:
                    totals[user], rewards = 0.0, rewards + 1
            if rewards * 100 >= len(own):
                want[c] = limit, rewards, len(own)
    got = {r["category"]: (r["threshold"], r["rewards"], r["valid_orders"]) for r in orders.threshold_search(spark, tables).collect()}
    assert got == want
