"""Approximate counts of frequent values against exact ones."""

from pyspark.sql import functions as F

from mailrisk.operators.links import heavy_hitters
from mailrisk.plans import link_jobs


def check(found, exact):
    n = sum(exact.values())
    assert {item for item, count in exact.items() if count >= 0.01 * n} <= set(found)
    for item, count in found.items():
        assert exact[item] >= 0.005 * n and abs(count - exact[item]) <= 0.005 * n


def test_more_values_than_the_sketch_can_hold(spark):
    # Made-up hosts: one in a third of all rows, some around the threshold, and 100,000 rare ones.
    i = F.col("id")
    host = F.when(i % 3 == 0, "hot").when(i % 100 < 40, F.concat(F.lit("h"), i % 100)).otherwise(F.concat(F.lit("rare"), F.pmod(F.xxhash64(i), F.lit(100_000))))
    rows = spark.range(0, 600_000, numPartitions=16).select(host.alias("host"))
    check({r.item: r.est_count for r in heavy_hitters(rows, "host", 0.01).collect()}, {r.host: r["count"] for r in rows.groupBy("host").count().collect()})
    assert heavy_hitters(rows.limit(0), "host", 0.01).count() == 0


def test_top_hosts_of_landed_mail(spark, sf001):
    exact = link_jobs.url_components(spark, sf001).where("NOT malformed").groupBy("host").count()
    check({r.host: r.est_count for r in link_jobs.approx_top_hosts(spark, sf001).collect()}, {r.host: r["count"] for r in exact.collect()})
