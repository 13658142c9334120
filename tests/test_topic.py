"""Message-topic jobs against plain-Python decoding and tokenizing."""

from collections import Counter, defaultdict
import datetime as dt

import pytest

from eventide.plans import topic
from tests.brute import decode, lower_tokens, messages, raw_tokens
from tests.compare import assert_same, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    tables = f"{data_root}/{request.param}"
    return tables, messages(tables)


def _tokens(m, lowercase):
    out = []
    for p, o, ts, v in zip(m.partition, m.offset, m.timestamp, m.value):
        if v is None:
            continue
        text = decode(v)
        for i, w in enumerate(lower_tokens(text) if lowercase else raw_tokens(text)):
            out.append(dict(partition=p, offset=o, pos=i, word=w, count=1, ts=ts))
    return out


def test_kafka_value_decode(spark, case):
    tables, m = case
    want = [dict(topic=t, partition=p, offset=o, timestamp=ts.to_pydatetime(), line=decode(v))
            for t, p, o, ts, v in zip(m.topic, m.partition, m.offset, m.timestamp, m.value)]
    got = topic.kafka_value_decode(spark, tables)
    assert_same(spark_rows(got), want, got.columns)


@pytest.mark.parametrize("lowercase", [False, True])
def test_tokenizers(spark, case, lowercase):
    tables, m = case
    got = topic.tokenize_lowercase(spark, tables) if lowercase else topic.tokenize_raw(spark, tables)
    assert_same(spark_rows(got), _tokens(m, lowercase), got.columns)


@pytest.mark.parametrize("lowercase", [False, True])
def test_running_word_counts(spark, case, lowercase):
    tables, m = case
    toks = sorted(_tokens(m, lowercase), key=lambda t: (t["ts"], t["partition"], t["offset"], t["pos"]))
    seen = Counter()
    for t in toks:
        seen[t["word"]] += 1
        t["count"] = seen[t["word"]]
    got = topic.word_count_job(spark, tables) if lowercase else topic.raw_word_count_job(spark, tables)
    assert_same(spark_rows(got), toks, got.columns)


def _day(ts):
    return ts.to_pydatetime().astimezone(dt.timezone.utc).date()


def test_word_top_k_and_heavy_words(spark, case):
    tables, m = case
    counts = Counter(t["word"] for t in _tokens(m, True))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    want = [dict(rank=i + 1, word=w, count=n) for i, (w, n) in enumerate(ranked)]
    got = topic.word_top_k(spark, tables)
    assert_same(spark_rows(got), want, got.columns)
    total = sum(counts.values())
    heavy = {r["word"]: r["approx_count"] for r in topic.approx_heavy_words(spark, tables).collect()}
    for w, n in counts.items():
        if n >= 0.001 * total:
            assert w in heavy
        if n < 0.0009 * total:
            assert w not in heavy
    for w, n in heavy.items():
        assert abs(n - counts[w]) <= 0.0001 * total


def test_words_per_day(spark, case):
    tables, m = case
    per_day = Counter()
    first = {}
    days = set()
    for p, o, ts, v in zip(m.partition, m.offset, m.timestamp, m.value):
        if v is None:
            continue
        d = _day(ts)
        days.add(d)
        for w in lower_tokens(decode(v)):
            per_day[(d, w)] += 1
            first[w] = min(first.get(w, d), d)
    got = topic.word_count_per_day(spark, tables)
    assert_same(spark_rows(got), [dict(day=d, word=w, count=n) for (d, w), n in per_day.items()],
                got.columns)
    words = defaultdict(set)
    for d, w in per_day:
        words[d].add(w)
    new = Counter(first.values())
    want = [dict(day=d, new_words=new.get(d, 0), words=len(words[d])) for d in days]
    got = topic.new_words_per_day(spark, tables)
    assert_same(spark_rows(got), want, got.columns)
    est = {r["day"]: r["distinct_words"] for r in topic.approx_distinct_words_per_day(spark, tables).collect()}
    for d in words:
        assert abs(est[d] - len(words[d])) <= 0.05 * len(words[d])


def test_word_totals_upsert(spark, case):
    tables, m = case
    totals, first, last = Counter(), {}, {}
    for ts, v in zip(m.timestamp, m.value):
        if v is None:
            continue
        d = _day(ts)
        for w in lower_tokens(decode(v)):
            totals[w] += 1
            first[w] = min(first.get(w, d), d)
            last[w] = max(last.get(w, d), d)
    want = [dict(word=w, count=n, first_day=first[w], last_day=last[w]) for w, n in totals.items()]
    got = topic.word_totals_upsert(spark, tables)
    assert_same(spark_rows(got), want, got.columns)


def test_decode_failures_and_offsets(spark, case):
    tables, m = case
    want = []
    for t, p, o, v in zip(m.topic, m.partition, m.offset, m.value):
        if v is None:
            want.append(dict(topic=t, partition=p, offset=o, problem="null"))
        elif len(v) == 0:
            want.append(dict(topic=t, partition=p, offset=o, problem="empty"))
        else:
            try:
                bytes(v).decode("utf-8")
            except UnicodeDecodeError:
                want.append(dict(topic=t, partition=p, offset=o, problem="invalid_utf8"))
    got = topic.decode_failure_report(spark, tables)
    assert_same(spark_rows(got), want, got.columns)
