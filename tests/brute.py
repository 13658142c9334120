"""Plain-Python versions of the jobs, written as directly as possible from
their definitions, to test the Spark jobs against."""

from __future__ import annotations

import re

import pandas as pd

INT = re.compile(r"\A[+-]?[0-9]+\Z")
DEC = re.compile(r"\A[+-]?[0-9]+(\.[0-9]+)?\Z")
WORD = re.compile(r"[A-Za-z0-9_]+")


def _int32(text):
    if text is None or not INT.match(text):
        return None
    v = int(text)
    return v if -2**31 <= v < 2**31 else None


def _dec(text):
    return float(text) if text is not None and DEC.match(text) else None


def parse_order(line):
    f = line.split(" ")
    if len(f) < 5:
        return None
    count, price = _int32(f[3]), _dec(f[4])
    if count is None or price is None:
        return None
    return f[0], f[1], f[2], float(count) * price


def parse_rule(line):
    f = line.split(" ")
    if len(f) < 2 or _dec(f[1]) is None:
        return None
    return f[0], _dec(f[1])


def reward_trace(tables_dir, factor=1.0):
    orders = pd.read_parquet(f"{tables_dir}/order_feed.parquet").drop_duplicates("seq")
    rules = pd.read_parquet(f"{tables_dir}/rule_feed.parquet").drop_duplicates("seq")
    events = []
    for seq, line in zip(rules.seq, rules.line):
        r = parse_rule(line)
        if r:
            events.append((seq, 1, r))
    for seq, line in zip(orders.seq, orders.line):
        o = parse_order(line)
        if o:
            events.append((seq, 0, o))
    events.sort(key=lambda e: (e[0], -e[1]))
    in_force, totals, trace = {}, {}, []
    for seq, kind, e in events:
        if kind == 1:
            in_force[e[0]] = (seq, e[1] * factor)
            continue
        oid, name, cat, amount = e
        key = (cat, oid)
        totals[key] = totals.get(key, 0.0) + amount
        rule_seq, th = in_force.get(cat, (None, None))
        total = totals[key]
        if th is None:
            status = "no_rule"
        elif total >= th:
            status = "rewarded"
            totals[key] = 0.0
        else:
            status = "below"
        trace.append(dict(seq=seq, category=cat, id=oid, name=name, amount=amount,
                          total=total, threshold=th, rule_seq=rule_seq, status=status))
    return trace


def decode(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


def raw_tokens(text):
    if text == "":
        return [""]
    runs = WORD.findall(text)
    if not runs:
        return []
    return ([""] + runs) if not WORD.match(text[0]) else runs


def lower_tokens(text):
    return WORD.findall(text.lower())


def messages(tables_dir):
    m = pd.read_parquet(f"{tables_dir}/message_log.parquet")
    return m.drop_duplicates(["topic", "partition", "offset"])
