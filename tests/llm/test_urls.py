"""Address rules and the word model. All addresses are made up for the test."""

from tablescope.llm.urls import EXAMPLES, UrlModel, count_words, judge_urls

MODEL = UrlModel(EXAMPLES)


def test_names_are_split_into_words():
    assert MODEL.split("freecasinobets") == ("free", "casino", "bets")
    assert MODEL.split("sciencenews") == ("science", "news")
    assert MODEL.split("qzkvj") == ("qzkvj",)
    assert MODEL.split("qzkvjcasino")[-1] == "casino"


def test_unseen_names_are_told_apart():
    bad = ["bestcasinojackpot.example.com", "cheap-viagra.example.org", "adtracker.example.com", "fastpaydayloans.example.com"]
    good = ["citymuseum.example.com", "open-library.example.org", "thtionth.example.com", "schoolnews.example.org"]
    assert all(MODEL.unwanted(host, "/en/1") > 0.5 for host in bad)
    assert all(MODEL.unwanted(host, "/en/1") <= 0.5 for host in good)


def test_other_kinds_of_unwanted_sites():
    bad = ["royalgamblingpalace.example.com", "euro-lottery-tickets.example.org", "verifyaccount-mybank.example.com", "megabingoparty.example.net"]
    good = ["myaccount.example.com", "savingsbank.example.org", "nobelprize.example.com", "villagebakery.example.org"]
    assert all(MODEL.unwanted(host, "/en/1") > 0.5 for host in bad)
    assert all(MODEL.unwanted(host, "/en/1") <= 0.5 for host in good)


def test_wanted_sites_that_share_words_with_unwanted_ones():
    bad = ["livesportsbook.com", "darknetlinks.org", "sexygirlschat.com", "cheapbacklinks.com", "instantcashloans.com", "bookmakerodds.com", "stolencardshop.net", "buyessaysfast.com"]
    good = ["adulteducation.org", "farmersmarket.org", "discountbooks.com", "pharmaresearch.org", "girlsfootball.com", "toolkit.org", "sexualhealth.org", "pettycash.org"]
    assert [host for host in bad if MODEL.unwanted(host, "/en/1") <= 0.5] == []
    assert [host for host in good if MODEL.unwanted(host, "/en/1") > 0.5] == []


def test_words_of_pages_guide_the_split(spark):
    text = "<p class='casino'>Windows and doors, a window, the Adsorption of gas.</p>" * 50
    rows = [(1, "http://windowbets.example.com/", text), (2, "http://windows.example.com/", text), (3, "http://adsorption.example.com/", None)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    words = count_words(frame)
    assert {r.word: r.n for r in words.collect()}["window"] == 100 and words.filter("word = 'casino'").count() == 0
    alone = {r.page_id: r.unwanted for r in judge_urls(frame).collect()}
    helped = {r.page_id: r for r in judge_urls(frame, words=words).collect()}
    assert alone[2] > helped[2].unwanted and alone[3] > helped[3].unwanted
    assert [helped[k].verdict for k in (1, 2, 3)] == ["block", "allow", "allow"]


def test_rules_and_odd_addresses(spark):
    expected = {
        "http://A.example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/de/1": ("a.example.net", "/de/1", "net/", "block"),
        "http://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://casino-win.org/fr/": ("casino-win.org", "/fr/", "org/fr/", "allow"),
        "http://casino-win.org/FR/": ("casino-win.org", "/FR/", None, "block"),
        "x://net?a://b": ("net", "", None, "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://" + "a" * 50_000 + ".net/": ("a" * 50_000 + ".net", "/", "net/", "block"),
    }
    rows = [(k, url, "x") for k, url in enumerate(expected)]
    frame = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(frame).collect()}
    assert got == dict(enumerate(expected.values()))
    assert judge_urls(frame.limit(0)).count() == 0
