"""Sender-domain profile counts against a plain-Python count over the landed rows."""

import collections
import re

from mailrisk.plans import link_jobs
from mailrisk.sources import read_table


def domain_of(sender):
    if sender is None:
        return ""
    m = re.search(r"<([^>]*)>", sender) if "<" in sender else None
    addr = (m.group(1) if m else ("" if "<" in sender else sender)).strip().lower()
    return addr.rsplit("@", 1)[-1] if "@" in addr else ""


def test_counts_match_plain_python(spark, sf001):
    rows = {r.msg_id: r for r in read_table(spark, sf001, "mail_raw").select("msg_id", "sender", "label").distinct().collect()}
    n = collections.Counter(domain_of(r.sender) for r in rows.values())
    phish = collections.Counter(domain_of(r.sender) for r in rows.values() if r.label is not None and r.label > 0)
    out = {r.sender_domain: r for r in link_jobs.sender_domain_profile(spark, sf001).collect()}
    assert {d: r.n_mails for d, r in out.items()} == dict(n)
    assert {d: r.n_phish for d, r in out.items() if r.n_phish} == {d: c for d, c in phish.items() if c}
