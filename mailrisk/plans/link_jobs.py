"""Link jobs: extracted links, their parts and flags, lookalikes and per-mail roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailrisk.functions import labels as lab
from mailrisk.functions.times import utc_month
from mailrisk.operators import corpus as C
from mailrisk.operators import links as L
from mailrisk.operators.reference import load_brands, load_suffix_rules
from mailrisk.session import new_work_path
from mailrisk.sources import read_table
from mailrisk.sources.tables import table_state
from mailrisk.functions import urls as U


def composed_mail(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    """One row per landed mail id with its cleaned, composed text."""
    cols = ["msg_id", "subject", "body", *extra]
    return C.with_composed(C.landed_mail(read_table(spark, folder, "mail_raw"), *cols))


def landed_texts(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Every landed row with its cleaned, composed text; re-landed copies are still in it."""
    return C.with_composed(read_table(spark, folder, "mail_raw").select("msg_id", "subject", "body", *extra))


_REFERENCE: dict = {}


def _reference(spark: SparkSession, folder: str, what: str, load):
    # The reference tables are small; read each once per application, and again when its files change.
    key = (spark.sparkContext.applicationId, what, table_state(spark, folder, what))
    if key not in _REFERENCE:
        _REFERENCE[key] = load()
    return _REFERENCE[key]


def rules_of(spark: SparkSession, folder: str):
    """ICANN public-suffix rules of the folder's suffix table."""
    return _reference(spark, folder, "suffix_rules", lambda: load_suffix_rules(read_table(spark, folder, "suffix_rules")))


def brands_of(spark: SparkSession, folder: str):
    """Brand labels of the folder's brand table."""
    return _reference(spark, folder, "brand_list", lambda: load_brands(read_table(spark, folder, "brand_list")))


def landed_links(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """The links of every landed row. Copies are dropped by the caller, after it has picked the few columns it needs."""
    return L.link_rows(landed_texts(spark, folder, *extra), "text", ["msg_id", *extra], rules_of(spark, folder))


def extract_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every link-like run of each mail's cleaned text, in order, repeats kept."""
    mail = landed_texts(spark, folder)
    return mail.select("msg_id", F.posexplode(U.extract_urls(F.col("text"))).alias("pos", "url")).select(
        "msg_id", F.col("pos").cast("int").alias("pos"), "url"
    ).distinct()


def url_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each extracted link normalised and split into host, path and query."""
    links = landed_links(spark, folder)
    return links.select("msg_id", "pos", "normalized", "host", "path", "query", "path_query", "malformed").distinct()


def domain_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct link host split by the public-suffix rules."""
    hosts = url_components(spark, folder).select("host").distinct().where(F.col("host").isNotNull())
    out = U.with_domain_parts(hosts, "host", rules_of(spark, folder))
    return out.select("host", "subdomain", "domain", "suffix", "registered_domain")


def ip_host(spark: SparkSession, folder: str) -> DataFrame:
    """Links whose host is a raw IPv4 address."""
    return landed_links(spark, folder).select("msg_id", F.col("pos").cast("int").alias("pos"), "is_ip").distinct()


def tld_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Links whose public suffix ends in a frequently abused top-level domain."""
    return landed_links(spark, folder).select("msg_id", F.col("pos").cast("int").alias("pos"), "last_tld", "tld_risk").distinct()


def subdomain_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Subdomain label count of each link, ignoring every 'www'."""
    return landed_links(spark, folder).select("msg_id", F.col("pos").cast("int").alias("pos"), F.col("depth").cast("int")).distinct()


def redirect_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Links whose path or query carries a redirect marker."""
    return landed_links(spark, folder).select("msg_id", F.col("pos").cast("int").alias("pos"), "has_redirect").distinct()


def auth_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Links whose path or query points at a login, verification or account page."""
    return landed_links(spark, folder).select("msg_id", F.col("pos").cast("int").alias("pos"), "has_auth").distinct()


def lookalike_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct link domain label scored by its closest brand."""
    links = landed_links(spark, folder)
    return L.lookalike_scores(links.select("domain"), brands_of(spark, folder))


def known_domain_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Per mail with links: share of links on a known brand with an ordinary top-level domain."""
    links = landed_links(spark, folder).select("msg_id", "pos", L.known_link(brands_of(spark, folder)).alias("known")).distinct()
    agg = links.groupBy("msg_id").agg(F.count(F.lit(1)).cast("int").alias("url_count"), F.count_if("known").cast("int").alias("legit_hits"))
    return agg.select("msg_id", "url_count", "legit_hits", F.round(F.col("legit_hits") / F.col("url_count"), 3).alias("ratio"))


def anchor_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """HTML mail whose link text names another registered domain than the link target."""
    mail = C.landed_mail(read_table(spark, folder, "mail_raw"), "msg_id", "body")
    return L.anchor_mismatch_rows(mail, ["msg_id"], "body", rules_of(spark, folder))


def url_features(spark: SparkSession, folder: str) -> DataFrame:
    """The ten URL fields of each mail, from its cleaned composed text."""
    mail = composed_mail(spark, folder)
    return L.url_features(mail, ["msg_id"], "text", rules_of(spark, folder), brands_of(spark, folder))


def _labelled_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The linked domains of each mail with the brand that they imitate and the mail's label ``y``.

    Only ids, labels and domains are written and shuffled, never a mail's text.
    """
    path = new_work_path(spark, "mail-domains")
    landed_links(spark, folder, "label").select("msg_id", "label", "domain", "malformed").distinct().write.parquet(path)
    links = spark.read.parquet(path)
    scores = L.lookalike_scores(links.select("domain"), brands_of(spark, folder))
    return L.with_lookalike(links, scores).withColumn("y", lab.label_from_number(F.col("label")))


def brand_impersonation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per imitated brand: lookalike domains, mail linking to them and its phishing share."""
    links = _labelled_domains(spark, folder).where(F.col("best_brand").isNotNull())
    per_mail = links.groupBy("best_brand", "msg_id").agg(F.max("y").alias("y"))
    mails = per_mail.groupBy("best_brand").agg(
        F.count(F.lit(1)).alias("n_mails"),
        F.count_if(F.col("y") == 1).alias("n_phish"),
        F.count(F.col("y")).alias("n_labelled"),
    )
    domains = links.groupBy("best_brand").agg(F.count_distinct("domain").alias("n_domains"))
    out = domains.join(mails, "best_brand")
    return out.select(
        F.col("best_brand").alias("brand"),
        "n_domains",
        "n_mails",
        "n_phish",
        "n_labelled",
        F.when(F.col("n_labelled") > 0, F.col("n_phish") / F.col("n_labelled")).alias("phish_share"),
    )


def lookalike_brand_drift_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Per imitated brand and month: lookalike domains that landed mail links to for the first time.

    Links are reduced to the first landing of each domain within tasks, so a domain in most mails costs no more than another.
    """
    links = landed_links(spark, folder, "landed_at")
    path = new_work_path(spark, "first-landings")
    links.groupBy("domain").agg(F.min(F.when(~F.col("malformed"), F.col("landed_at"))).alias("first_landed")).write.parquet(path)
    first = spark.read.parquet(path).where("first_landed IS NOT NULL")
    close = L.lookalike_scores(first, brands_of(spark, folder)).where("score > 0")
    return first.join(close, "domain").groupBy(F.col("best_brand").alias("brand"), utc_month("first_landed").alias("month")).agg(F.count("*").alias("new_domains"))


def risky_host_mails(spark: SparkSession, folder: str) -> DataFrame:
    """(msg_id, host) of every risky link: abused top-level domain, raw address or brand lookalike.

    Only ids, hosts and flags of the links are written and shuffled, never a mail's text.
    """
    flagged = ((F.col("tld_risk") == 1.0) | F.col("is_ip")).alias("flagged")
    path = new_work_path(spark, "mail-hosts")
    landed_links(spark, folder).select("msg_id", "host", "domain", flagged).distinct().write.parquet(path)
    hosts = spark.read.parquet(path).where("host IS NOT NULL")
    close = L.lookalike_scores(hosts.select("domain"), brands_of(spark, folder)).where(F.col("score") >= L.LOOKALIKE_THRESHOLD).select("domain", "score")
    return hosts.join(close, "domain", "left").where("flagged OR score IS NOT NULL").select("msg_id", "host").distinct()


def top_risky_hosts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k hosts reaching the most mail through risky links (abused TLD, address, lookalike)."""
    labels = read_table(spark, folder, "mail_raw").select("msg_id", lab.label_from_number(F.col("label")).alias("y")).distinct()
    hosts = risky_host_mails(spark, folder).join(labels, "msg_id").groupBy("host").agg(F.count("*").alias("n_mails"), F.count_if(F.col("y") == 1).alias("n_phish"))
    top = hosts.orderBy(F.col("n_mails").desc(), F.col("host").asc()).limit(k)
    w = Window.orderBy(F.col("n_mails").desc(), F.col("host").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "host", "n_mails", "n_phish")


def approx_top_hosts(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Link hosts that hold at least ``support`` of all link occurrences, with approximate counts."""
    links = landed_links(spark, folder).select("msg_id", "pos", "host", "malformed").distinct().where(~F.col("malformed"))
    return L.heavy_hitters(links, "host", support).withColumnRenamed("item", "host")


def sender_domain_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender domain: mail volume, labelled and phishing mail, and mail with risky links.

    The sender is a bare address or 'Name <address>'; the domain is what follows
    the last '@', lower-cased ('' when there is none). One sender holds a large
    share of all mail, so the roll-up relies on map-side partial aggregation:
    each task ships one partial row per domain, however hot.
    """
    mail = composed_mail(spark, folder, extra=("sender", "label"))
    addr = F.lower(F.trim(F.when(F.col("sender").contains("<"), F.regexp_extract("sender", r"<([^>]*)>", 1)).otherwise(F.col("sender"))))
    mail = mail.withColumn("sender_domain", F.when(addr.contains("@"), F.substring_index(addr, "@", -1)).otherwise(F.lit("")))
    feats = L.url_features(mail, ["msg_id"], "text", rules_of(spark, folder), brands_of(spark, folder), carry=("sender_domain", "label"))
    y = lab.label_from_number(F.col("label"))
    risky = (F.col("max_tld_risk_score") == 1.0) | F.col("has_ip_url") | (F.col("domain_typosquatting_score") >= L.LOOKALIKE_THRESHOLD)
    agg = feats.groupBy("sender_domain").agg(
        F.count(F.lit(1)).alias("n_mails"),
        F.count(y).alias("n_labelled"),
        F.count_if(y == 1).alias("n_phish"),
        F.count_if(F.col("has_url")).alias("n_with_links"),
        F.count_if(risky).alias("n_risky_links"),
    )
    return agg.select(
        "sender_domain", "n_mails", "n_labelled", "n_phish",
        F.when(F.col("n_labelled") > 0, F.col("n_phish") / F.col("n_labelled")).alias("phish_share"),
        "n_with_links", "n_risky_links",
    )
