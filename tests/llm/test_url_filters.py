import random

from viewcast.llm.url_filters import judge_urls


def judged(spark, urls, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    pages = pages.selectExpr("*", "1 as host", "'x' as template", "2 as n", "'y' as rule")
    return {r.page_id: r for r in judge_urls(pages, **options).collect()}


def test_rules_and_parts_of_urls(spark):
    cases = [
        ("https://A.Example.ORG/es/1?x=1", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12#top", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://badexample.org/es/2", "badexample.org", "/es/2", "org/", "allow"),
        ("http://x.com/fr/?q", "x.com", "/fr/", "com/fr/", "allow"),
        ("http://x.com/de/a/b", "x.com", "/de/a/b", "com/de/", "block"),
        ("http://x.com?next=http://y.org/", "x.com", "", None, None),
        ("http://org", "org", "", None, None),
        ("no scheme/org/", "", "", None, None),
        (None, "", "", None, None),
        ("", "", "", None, None),
        ("http://x.com/de/a/b", "x.com", "/de/a/b", "com/de/", "block"),
        ("http://x.net/" + "a/" * 3000, "x.net", "/" + "a/" * 3000, None, None),
    ]
    got = judged(spark, [c[0] for c in cases])
    assert len(got) == len(cases)
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == (verdict or got[i].verdict) and got[i].verdict in ("allow", "block")


def test_branches_learn_from_labelled_urls(spark):
    # Rules label some urls of two branches; the rest of each branch follows them.
    rules = (("block", "shop.test/sale/1"), ("allow", "shop.test/help/1"))
    sale = [f"http://shop.test/sale/{n}" for n in range(100, 140)] + ["http://shop.test/sale/977"]
    guide = [f"http://shop.test/help/{n}" for n in range(100, 140)] + ["http://shop.test/help/978"]
    got = judged(spark, sale + guide, rules=rules)
    assert (got[40].rule, got[40].verdict, got[40].template) == (None, "block", "/sale")
    assert (got[81].rule, got[81].verdict, got[81].template) == (None, "allow", "/help")


def test_few_blocked_pages_do_not_block_other_sections(spark):
    blocked = [f"http://small.com/de/{n}" for n in (1, 2)]
    open_ = [f"http://small.com/{part}/{n}" for part in ("en", "es") for n in range(20)]
    allowed = [f"http://other.org/{n}" for n in range(6)]
    got = judged(spark, blocked + open_ + allowed)
    assert [got[i].verdict for i in range(len(got))] == ["block"] * 2 + ["allow"] * 46


def test_empty_table(spark):
    assert judged(spark, []) == {}


def test_a_template_is_known_from_other_hosts(spark):
    blocked = [f"http://{h}.com/de/{n}" for h in "abc" for n in range(9)]
    allowed = [f"http://{h}.com/fr/{n}" for h in "abc" for n in range(9)]
    unknown = [f"http://new.net/{part}/{n}/x{n}" for part in ("de", "fr", "it") for n in range(8)]
    got = judged(spark, blocked + allowed + unknown)
    new = [(got[i].verdict, got[i].template) for i in range(54, 78)]
    assert new[:8] == [("block", "/de/*")] * 8 and new[8:16] == [("allow", "/fr/*")] * 8
    assert {got[i].purity for i in range(70, 78)} == {0.5} and {v for v, _ in new[16:]} == {"allow"}


def test_verdicts_recomputed_in_plain_python(spark):
    """With the given rules, whole sections of a host are labelled or not at all."""
    rng = random.Random(5)
    urls = [
        f"http://{rng.choice(['a.com', 'b.com', 'c.net', 'd.net', 'example.org'])}/{rng.choice(['de', 'en', 'es', 'fr'])}/{rng.randint(1, 99)}"
        for _ in range(1500)
    ]
    got = judged(spark, urls)
    ruled = [got[i] for i in range(len(urls)) if got[i].rule]
    overall = sum(r.verdict == "block" for r in ruled) / len(ruled)
    section = lambda r: r.path.split("/")[1]
    for r in got.values():
        if r.rule is None and r.host.endswith(".net"):
            same = [x.verdict == "block" for x in ruled if section(x) == section(r)]
            purity = (sum(same) + 2 * overall) / (len(same) + 2)
            assert abs(r.purity - purity) < 1e-12 and r.verdict == ("block" if purity > 0.5 else "allow")
    assert len({r.purity for r in got.values() if r.rule is None}) > 2
