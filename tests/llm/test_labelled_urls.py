"""The labelled URLs teach the classifier to judge hosts that it has not seen."""

from __future__ import annotations

from tripweave.llm import labelled_urls, url_filter
from tripweave.plans import loads

# Host names made up for the test.
SPAM = ("mega-slots-palace luckyroulette royal-bingo-room pokerstarz wagerking nude-webcams eroticvideos sexchat-live buyviagra "
        "discount-cialis-shop steroids4u diet-pills-direct paydayloans-now quickcash-advance bad-credit-lender bitcoin-doubler "
        "forexprofits claim-your-prize giftcard-winner bannerads popup-clicks pixeltracker affiliate-traffic buy-backlinks "
        "warez-torrents keygen-cracks replica-rolex verify-account-login").split()
ORDINARY = ("springfield-library countyhospital the-daily-herald mountain-hiking-guide breadrecipes city-council physics-department "
            "chess-league smallgarden village-theatre railwaymuseum oldmaps family-history river-ferry linuxforum python-docs "
            "piano-teacher youth-orchestra dentalclinic birdwatching local-bakery marine-biology football-results gallery-of-design "
            "primaryschool weather-station book-review knitting-society").split()
NAMES = ("kodira velmont brastico nuvola ferrandi oxbury lindqvist marchetti dunmore tavira zelkova pomerant hollis okonkwo "
         "arvidsson galbraith montrose selwyn cortina wexford").split()


def right_share(judged, wanted: str) -> float:
    return judged.selectExpr(f"avg(CAST(verdict = {wanted} AS DOUBLE))").first()[0]


def test_unseen_hosts_of_many_kinds(spark):
    labelled = labelled_urls.labelled_urls(spark)
    urls = spark.createDataFrame([(f"https://{host}.example.{top}/en/{i}", want) for want, hosts in (("block", SPAM), ("allow", ORDINARY), ("name", NAMES))
                                  for i, host in enumerate(hosts) for top in ("com", "net", "org")], "url string, want string")
    known = {r.host for r in labelled.select("host").distinct().collect()}
    assert not known & {f"{host}.example.{top}" for host in SPAM + ORDINARY + NAMES for top in ("com", "net", "org")}
    judged = url_filter.judge(urls, labelled, rules=()).cache()
    for want in ("block", "allow"):
        assert right_share(judged.filter(f"want = '{want}'"), "want") >= 0.85
    assert right_share(judged.filter("want = 'name'"), "'allow'") >= 0.85


def test_hosts_held_out_of_the_table(spark):
    name = "regexp_replace(regexp_replace(host, '^(www|m|blog|shop)[.]', ''), '[.]example[.].*$', '')"
    labelled = labelled_urls.labelled_urls(spark).selectExpr("*", f"pmod(xxhash64({name}), 5) = 0 AS held").cache()
    held = labelled.filter("held").selectExpr("concat('https://', host, '/') AS url", "verdict AS want")
    judged = url_filter.judge(held, labelled.filter("NOT held"), rules=()).cache()
    for want in ("block", "allow"):
        assert right_share(judged.filter(f"want = '{want}'"), "want") >= 0.9


def test_urls_are_judged_after_a_load_has_counted_its_rows(spark, sf0001):
    loads.load_green_trips(spark, sf0001)
    rows = labelled_urls.page_verdicts(spark, sf0001)
    assert {r.verdict for r in rows.collect()} <= {"allow", "block"} and rows.count() > 0
