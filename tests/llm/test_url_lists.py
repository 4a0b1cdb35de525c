"""URL filters against a look through all dated records."""

import random
from datetime import datetime, timedelta

from meterwise.llm.url_lists import judge_captures

DAY = datetime(2022, 1, 1)


def test_matches_a_look_through_the_records(spark):
    rng = random.Random(1)
    names = ["example.com", "a.example.com", "b.example.com", "com", "a.example.com/x?q=1", "example.org"]
    records = [(rng.choice(names), rng.choice(["block", "allow", None]), DAY + timedelta(days=rng.randrange(30))) for _ in range(60)]
    records = list({(n, d): (n, v, d) for n, v, d in records}.values())
    urls = ["http://A.example.com/x?q=1#top", "https://b.example.com:8080/", "//user@example.org", "http://xexample.com/", "not a url", ""]
    captures = [(rng.choice(urls), DAY + timedelta(days=rng.randrange(-2, 33)), k) for k in range(200)]
    hosts = {urls[0]: "a.example.com", urls[1]: "b.example.com", urls[2]: "example.org", urls[3]: "xexample.com"}

    def judged(url, at):
        best = (None, None)
        for name in sorted(set(names), key=len):
            known = [(d, v) for n, v, d in records if n == name and d <= at]
            host = hosts.get(url, "")
            fits = host == name or host.endswith(f".{name}") or (url == urls[0] and name.endswith("q=1"))
            if fits and known and max(known, key=lambda k: k[0])[1]:
                best = (max(known, key=lambda k: k[0])[1], name)
        return best

    history = spark.createDataFrame(records, "entry string, verdict string, dated timestamp")
    history = history.replace("b.example.com", "B.Example.com", "entry")
    got = judge_captures(spark.createDataFrame(captures, "url string, fetched_at timestamp, best int"), history).collect()
    assert len(got) == len(captures)
    for r in got:
        verdict, name = judged(r.url, r.fetched_at)
        assert (r.listed_as, r.list_entry or "") == (verdict, name or ""), r


def test_odd_tables(spark):
    captures = spark.createDataFrame([(None, DAY), ("http://a.com", None), ("http://a.com", DAY), ("http://a.com", DAY)], "url string, fetched_at timestamp")
    history = spark.createDataFrame([("a.com", "block", DAY), (None, "block", DAY), ("a.com", "x", None)], "entry string, verdict string, dated timestamp")
    assert sorted(r.listed_as or "" for r in judge_captures(captures, history).collect()) == ["", "", "block", "block"]
    assert judge_captures(captures, history.limit(0)).where("listed_as is null").count() == 4
    assert judge_captures(captures.limit(0), history).count() == 0
