import pytest

from claimdock.llm import jobs
from claimdock.llm.page_labels import label_by_content
from claimdock.llm.urls import classify_urls
from tests.llm.corpus import generate_text

# url: (host, path, rule, verdict)
RULE_CASES = {
    "https://WWW.Example.NET/en/1?x=/de/": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/1#top": ("example.net", "/EN/1", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://a.example.com/de/7": ("a.example.com", "/de/7", "example.com/de/", "block"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "x://É.org/fr/a://b\nc": ("É.org", "/fr/a://b\nc", "org/fr/", "allow"),
    "http://internet/": ("internet", "/", None, "allow"),
    "http://deep.test" + "/a" * 5000: ("deep.test", "/a" * 5000, None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
LABELLED = [
    *(
        (f"http://shop.test/{lang}/item/{n}", False)
        for lang in ("en", "de", "fr")
        for n in range(40)
    ),
    *(
        (f"http://shop.test/{lang}/ads/{n}.html", True)
        for lang in ("en", "de", "fr")
        for n in range(4)
    ),
    *(
        (f"http://spam.org/{lang}/post-{n}", True)
        for lang in ("en", "fr")
        for n in range(10)
    ),
    *((f"http://blog.test/en/ads/{n}.html", False) for n in range(30)),
    ("http://once.test/a", True),
]
UNLABELLED = {
    "http://shop.test/es/ads/999.html": "block",
    "http://shop.test/es/item/123e4567-e89b-12d3-a456-426614174000": "allow",
    "http://blog.test/en/ads/999.html": "allow",
    "http://spam.org/never/seen": "block",
    "http://spam.org/fr/post-99": "allow",
    "http://once.test/b": "allow",
}
SCHEMA = "url string, bad boolean"


@pytest.fixture(scope="module")
def judged(session):
    rows = LABELLED + [(url, None) for url in [*RULE_CASES, *UNLABELLED, None]]
    conflicting_columns = ("1 as host", "2 as row", "3 as shape")
    pages = session.createDataFrame(rows, SCHEMA).selectExpr("*", *conflicting_columns)
    result = classify_urls(pages, jobs.URL_RULES).collect()
    assert len(result) == len(rows)
    return {row.url: row for row in result}


def test_longest_matching_rule_takes_precedence(judged):
    assert {url: judged[url][4:8] for url in RULE_CASES} == RULE_CASES
    assert {(row.row, row.shape) for row in judged.values()} == {(2, 3)}


def test_templates_classify_unlabelled_urls(judged):
    assert {url: judged[url].verdict for url in UNLABELLED} == UNLABELLED


def test_merges_similar_branches_to_pool_sparse_labels(judged):
    templates = {row.template for row in judged.values() if row.host == "shop.test"}
    assert templates == {"/*/item/#", "/*/ads/#.html"}


def test_empty_input_returns_no_rows(session):
    assert classify_urls(session.createDataFrame([], SCHEMA)).collect() == []


def test_labels_pages_by_visible_text(session):
    boilerplate = (
        "<script>if (a < b && c) { $('#x') }</script><!-- ### --><nav>| a | b |</nav>"
        * 9
    )
    texts = [
        f"{boilerplate}<p>{generate_text(1, 48)}</p>",
        "<p>" + "win $$$ " * 40,
        "",
        None,
    ]
    pages = session.createDataFrame(
        list(enumerate(texts)), "page_id bigint, html string"
    )
    rows = label_by_content(pages.selectExpr("*", "'http://a.test/' as url")).collect()
    assert [row.bad for row in sorted(rows)] == [False, True, True, None]
