"""Campaigns and blind spots on small mail tables, made up for the tests, against plain Python."""

import datetime as dt
import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from mailrisk.operators import graph
from mailrisk.plans import link_jobs, review_jobs, score_jobs, signal_jobs
from mailrisk.session import new_work_path
from mailrisk.sources.tables import SCHEMAS


def folder_with(spark, **tables):
    folder = new_work_path(spark, "test-tables")
    tables = {"suffix_rules": [("com", "ICANN"), ("tk", "ICANN"), ("xyz", "ICANN")], "brand_list": [("paydexa", "www.paydexa.com", "global")]} | tables
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def mail(i, hosts, label=1, day=1):
    links = " ".join(f"http://{host}/x" for host in hosts)
    return (i, "a.csv", None, None, None, dt.datetime(2024, 1, day), "Hello", f"see {links} now", label, 1)


def united(groups):
    """Union-find over sets of hosts."""
    parts = []
    for hosts in groups:
        near = [p for p in parts if p & hosts]
        parts = [p for p in parts if not p & hosts] + [set(hosts).union(*near)]
    return parts


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 100 + i) for i in range(1, 300)] + [(500, 501), (501, 502), (502, 500), (7, 7), (900, 900), (399, 100)]
    found = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    parts = united([{a, b} for a, b in links if a != b])
    assert found == {node: min(part) for part in parts for node in part}
    assert graph.connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_campaigns_equal_a_union_find(spark):
    hosts = {1: {"a.tk", "b.tk"}, 2: {"B.tk", "c.tk"}, 3: {"d.xyz"}, 4: {"safe.com"}, 5: {"safe.com", "d.xyz"}, 6: {"10.0.0.1"}, 7: {"payd3xa.com", "c.tk"}, 8: set(), 9: {"z.tk"}}
    hosts |= {i: {"hot.tk"} | ({f"h{i}.tk"} if i % 10 == 0 else set()) for i in range(100, 160)}
    rows = [mail(i, sorted(h), label=(1, 0, None, 2)[i % 4], day=1 + i % 20) for i, h in hosts.items()]
    folder = folder_with(spark, mail_raw=[*rows, rows[0], rows[-1]])
    risky = {i: {h.lower() for h in hs if h != "safe.com"} for i, hs in hosts.items()}
    expected = []
    for part in united([h for h in risky.values() if h]):
        ids = [i for i, h in risky.items() if h & part]
        days = [1 + i % 20 for i in ids]
        expected.append((min(ids), len(ids), len(part), sum(i % 4 in (0, 3) for i in ids), dt.datetime(2024, 1, min(days)), dt.datetime(2024, 1, max(days))))
    found = review_jobs.phishing_campaigns(spark, folder)
    assert found.columns == ["campaign_id", "n_mails", "n_hosts", "n_phish", "first_landed", "last_landed"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_top_risky_hosts_count_each_mail_once(spark):
    rows = [mail(1, ["a.tk", "a.tk"]), mail(2, ["a.tk", "b.tk"], label=0), mail(3, ["safe.com"]), mail(4, ["b.tk"])]
    found = link_jobs.top_risky_hosts(spark, folder_with(spark, mail_raw=[*rows, rows[0]])).collect()
    assert [tuple(r) for r in found] == [(1, "a.tk", 2, 1), (2, "b.tk", 2, 1)]


def test_blind_spots_equal_a_count_over_all_pairs(spark, sf001):
    signals = {r.msg_id: r for r in signal_jobs.text_features(spark, sf001).collect()}
    linked = {r.msg_id for r in link_jobs.extract_urls(spark, sf001).select("msg_id").distinct().collect()}

    def shown(i):
        s = signals[i]
        own = {"urgency": s.urgency_score > 0, "credential_request": s.credential_request, "generic_greeting": s.generic_greeting,
               "threatening_language": s.threatening_language, "delivery": s.package_delivery_context, "has_url": i in linked}
        return sorted([name for name, on in own.items() if on] + [s.financial_context] * (s.financial_context != "none"))

    expected = {}
    for r in score_jobs.pairs(spark, sf001).where(F.col("model") == "cascade_v2").collect():
        names = shown(r.msg_id)
        for name in ["all", *names, *map("+".join, combinations(names, 2))]:
            c = expected.setdefault(name, [0, 0, 0, 0])
            c[2 * r.label] += 1
            c[2 * r.label + 1] += (r.score > 0.35) != bool(r.label)
    found = {r.slice: r for r in review_jobs.blind_spot_report(spark, sf001).collect()}
    assert {name: [r.n_legit, r.false_alarms, r.n_phish, r.missed] for name, r in found.items()} == expected
    for r in found.values():
        assert r.false_alarm_rate == (pytest.approx(r.false_alarms / r.n_legit) if r.n_legit else None)
        assert r.miss_rate == (pytest.approx(r.missed / r.n_phish) if r.n_phish else None)


def test_let_through_mail_is_alerted_once_a_host_of_it_is_exposed(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [mail(1, ["a.tk", "b.tk"], day=1), mail(2, ["A.tk"], day=2), mail(3, ["a.tk", "b.tk", "c.tk"], day=9), mail(4, ["c.tk", "safe.com"]), mail(5, ["safe.com"]), mail(6, ["b.tk"]), mail(7, ["a.tk"])]
    log = [(1, "cascade_v2", day(5), 0.9), (2, "cascade_v2", day(3), 0.35), (4, "cascade_v2", day(2), 0.6), (4, "stage1_v3", day(2), 0.99), (5, "cascade_v2", day(2), 0.9),
           (6, "cascade_v2", day(4), 0.7), (7, "cascade_v2", day(4), None)]
    found = review_jobs.retroactive_alerts(spark, folder_with(spark, mail_raw=[*rows, rows[1]], verdict_log=[*log, log[0]]))
    assert sorted(tuple(r) for r in found.collect()) == [
        (2, None, day(2), 1, day(5), False), (3, None, day(9), 2, day(4), True), (7, None, day(1), 1, day(5), False)]


def test_a_lookalike_domain_counts_in_its_first_month(spark):
    rows = [mail(1, ["payd3xa.com"], day=3), mail(2, ["www.payd3xa.tk", "paydexaa.com"], day=2), mail(3, ["safe.com", "paydexa.com"])]
    later = (4, "a.csv", None, None, None, dt.datetime(2024, 2, 1), "Hello", "see http://payd3xa.com/x http://paydexa1.tk/x", None, 1)
    folder = folder_with(spark, mail_raw=[*rows, rows[0], later, later])
    found = {(r.brand, r.month): r.new_domains for r in link_jobs.lookalike_brand_drift_monthly(spark, folder).collect()}
    report = {r.brand: r.n_domains for r in link_jobs.brand_impersonation_report(spark, folder).collect()}
    assert found == {("paydexa", "2024-01"): 2, ("paydexa", "2024-02"): 1}
    assert report == {"paydexa": 3}
