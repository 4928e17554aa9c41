"""Jobs for people who review mail: campaigns to block and kinds of mail that the cascade misjudges."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.functions import labels as lab
from mailrisk.functions import signals as S
from mailrisk.functions import urls as U
from mailrisk.functions.text import cut, with_clean_text
from mailrisk.operators import cascade as K
from mailrisk.operators.graph import connected_components
from mailrisk.plans.link_jobs import risky_host_mails
from mailrisk.plans.score_jobs import latest, pairs
from mailrisk.plans.signal_jobs import raw_mail
from mailrisk.session import new_work_path
from mailrisk.sources import read_table


def phishing_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Mails that share risky hosts, directly or through other mails, as one campaign each.

    Only hosts are linked with each other: those of one mail with the first of them. Mails are summed up by
    their first host before that host's campaign is looked up, so a host in most mails is one row there.
    """
    hosts = risky_host_mails(spark, folder)
    first = hosts.groupBy("msg_id").agg(F.min("host").alias("first"))
    links = hosts.join(first, "msg_id").where("host <> first").select(F.col("first").alias("a"), F.col("host").alias("b")).distinct()
    campaign = hosts.select("host").distinct().join(connected_components(links), F.col("host") == F.col("node"), "left").select(
        "host", F.coalesce("component", "host").alias("campaign"))
    mail = read_table(spark, folder, "mail_raw").select("msg_id", "landed_at", lab.label_from_number(F.col("label")).alias("label")).distinct()
    by_host = first.join(mail, "msg_id").groupBy(F.col("first").alias("host")).agg(
        F.min("msg_id").alias("id"), F.count("*").alias("mails"), F.count_if(F.col("label") == 1).alias("phish"), F.min("landed_at").alias("since"), F.max("landed_at").alias("until"))
    return campaign.join(by_host, "host", "left").groupBy("campaign").agg(
        F.min("id").alias("campaign_id"), F.sum("mails").alias("n_mails"), F.count("*").alias("n_hosts"), F.sum("phish").alias("n_phish"),
        F.min("since").alias("first_landed"), F.max("until").alias("last_landed")).drop("campaign")


def retroactive_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Mail that the cascade let through although it links to a host that other mail has exposed.

    A risky host is exposed once a mail that links to it scores as phishing. Mail that was never scored counts as
    let through. Mail details are joined last, to the mails to pull back.
    """
    own = latest(spark, folder).where("model = 'cascade_v2'").select("msg_id", "score", "scored_at")
    path = new_work_path(spark, "scored-hosts")
    risky_host_mails(spark, folder).join(own, "msg_id", "left").write.parquet(path)
    hosts = spark.read.parquet(path)
    exposed = hosts.where(F.col("score") > K.PHISHING_ABOVE).groupBy("host").agg(F.min("scored_at").alias("exposed_at"))
    passed = hosts.where(F.col("score").isNull() | (F.col("score") <= K.SUSPECT_ABOVE)).select("msg_id", "host")
    alerts = passed.join(exposed, "host").groupBy("msg_id").agg(F.count("*").alias("n_hosts"), F.min("exposed_at").alias("exposed_at"))
    mail = read_table(spark, folder, "mail_raw").select("msg_id", "receiver", "landed_at")
    return mail.join(alerts, "msg_id").distinct().select(
        "msg_id", "receiver", "landed_at", "n_hosts", "exposed_at", (F.col("exposed_at") <= F.col("landed_at")).alias("known_on_arrival"))


# Signals of a slice in alphabetical order, each with its condition.
SIGNALS = {
    "bank_alert": "financial_context = 'bank_alert'",
    "credential_request": "credential_request",
    "delivery": "package_delivery_context",
    "generic_greeting": "generic_greeting",
    "has_url": "has_url",
    "invoice": "financial_context = 'invoice'",
    "payment_request": "financial_context = 'payment_request'",
    "threatening_language": "threatening_language",
    "urgency": "urgency_score > 0",
}


def slices(names) -> list[tuple[str, int]]:
    """Every slice and the bits of its signals: all mail, single signals and pairs of them."""
    bits = {name: 1 << k for k, name in enumerate(names)}
    return [("all", 0), *bits.items(), *((f"{a}+{b}", bits[a] | bits[b]) for a, b in combinations(bits, 2))]


def blind_spot_report(spark: SparkSession, folder: str) -> DataFrame:
    """False alarms and missed phishing of the deployed cascade by one or two signals that mails show.

    A mail's signals are bits of one number. Mails are counted by that number, of which there are 512 at
    most, and only the counts are spread over the slices.
    """
    mail = with_clean_text(raw_mail(spark, folder).withColumn("composed", cut(F.col("raw"))), "composed", "text")
    mail = S.with_text_features(mail.withColumn("has_url", F.size(U.extract_urls(F.col("text"))) > 0), "raw")
    shown = sum((F.when(F.expr(condition), 1 << k).otherwise(0) for k, condition in enumerate(SIGNALS.values())), F.lit(0))
    signals = mail.select("msg_id", shown.alias("shown")).distinct()
    scored = pairs(spark, folder).where("model = 'cascade_v2'").select("msg_id", "label", (F.col("score") > K.SUSPECT_ABOVE).alias("flagged"))
    counts = scored.join(signals, "msg_id").groupBy("shown").agg(
        F.count_if(F.expr("label = 0")).alias("legit"), F.count_if(F.expr("label = 0 AND flagged")).alias("alarms"), F.count_if(F.expr("label = 1")).alias("phish"), F.count_if(F.expr("label = 1 AND NOT flagged")).alias("missed"))
    every = F.array(*(F.struct(F.lit(name).alias("slice"), F.lit(bits).alias("bits")) for name, bits in slices(SIGNALS)))
    spread = counts.select("*", F.explode(F.filter(every, lambda s: F.col("shown").bitwiseAND(s["bits"]) == s["bits"])).alias("s"))
    sums = spread.groupBy("s.slice").agg(*(F.sum(name).alias(name) for name in ("legit", "alarms", "phish", "missed")))
    return sums.select(
        "slice", F.col("legit").alias("n_legit"), F.col("alarms").alias("false_alarms"), F.when(F.col("legit") > 0, F.col("alarms") / F.col("legit")).alias("false_alarm_rate"),
        F.col("phish").alias("n_phish"), "missed", F.when(F.col("phish") > 0, F.col("missed") / F.col("phish")).alias("miss_rate"))
