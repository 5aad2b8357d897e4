from datetime import datetime, timedelta

import numpy as np

from auric.llm.url_lists import judge_captures

# Hosts and list entries are made up for the test.
HOSTS = ["a.example", "www.a.example", "b.example", "x.b.example", "ba.example"]
PATTERNS = ["a.example", "example", "b.example", "b.example/p", "x.b.example/p/q", "p"]
START = datetime(2024, 1, 1)


def covers(pattern, url):
    host, *steps = url.lower().split("?")[0].split("//")[1].strip("/").split("/")
    domain, *path = pattern.split("/")
    return host == domain and steps[:len(path)] == path if path else ("." + host).endswith("." + domain)


def judged(url, fetched, entries):
    best = []
    for pattern in PATTERNS:
        past = sorted((d, not on) for p, on, d in entries if p == pattern and d <= fetched)
        if past and not past[-1][1] and covers(pattern, url):
            best.append((-len(pattern), pattern, past[-1][0]))
    return (True, *min(best)[1:]) if best else (False, None, None)


def test_captures_match_a_replay_of_the_list(spark):
    rng = np.random.default_rng(1)
    def day():
        return START + timedelta(days=int(rng.integers(0, 30)))

    entries = [(PATTERNS[rng.integers(len(PATTERNS))], bool(rng.integers(2)), day()) for _ in range(40)]
    captures = [(i, f"https://{HOSTS[rng.integers(5)]}{['', '/', '/p', '/P/q?x=1', '/pq'][rng.integers(5)]}", day())
                for i in range(300)]
    got = judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched timestamp"),
                         spark.createDataFrame([*entries, (None, True, START), ("a.example", True, None)],
                                               "pattern string, listed boolean, dated timestamp")).collect()
    assert {tuple(r) for r in got} == {(i, u, f, *judged(u, f, entries)) for i, u, f in captures}


def test_urls_that_break_the_rules_are_judged(spark):
    urls = ["http://bad.example/a|b", "http://bad.example/a b", "http://bad.example/%zz", "http://my_host.bad.example/",
            "http://me:pw@bad.example:80\\a?b", "http://good.example/p|q/r", "http://good.example/?http://bad.example/"]
    captures = spark.createDataFrame([(i, u, START) for i, u in enumerate(urls)], "page_id long, url string, fetched timestamp")
    entries = spark.createDataFrame([("bad.example", True, START), ("good.example/p|q", True, START)],
                                    "pattern string, listed boolean, dated timestamp")
    found = {r["page_id"]: r["pattern"] for r in judge_captures(captures, entries).collect()}
    assert found == dict.fromkeys(range(5), "bad.example") | {5: "good.example/p|q", 6: None}


def test_odd_rows(spark):
    rows = [(1, None, START), (2, "not a url", START), (3, "http://a.example", None), (None, "http://a.example", START),
            (4, "http://a.example", START), (4, "http://a.example", START)]
    captures = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, fetched timestamp, pattern string")
    entries = spark.createDataFrame([("A.example", True, START)], "pattern string, listed boolean, dated timestamp")
    got = judge_captures(captures, entries).collect()
    assert sorted((str(r["page_id"]), r["listed"]) for r in got) == [
        ("1", False), ("2", False), ("3", False), ("4", True), ("4", True), ("None", True)]
    assert judge_captures(captures.limit(0), entries).collect() == []
    assert not any(r["listed"] for r in judge_captures(captures, entries.limit(0)).collect())


def test_very_long_paths(spark):
    # Paths made up for the test, far deeper than any pattern.
    deep = "http://a.example/p/q" + "/x" * 50_000
    captures = spark.createDataFrame([(1, deep, START), (2, deep.replace("/q", "/r"), START)], "page_id long, url string, fetched timestamp")
    entries = spark.createDataFrame([("a.example/p/q", True, START), (None, True, START)], "pattern string, listed boolean, dated timestamp")
    assert {r["page_id"]: r["pattern"] for r in judge_captures(captures, entries).collect()} == {1: "a.example/p/q", 2: None}
