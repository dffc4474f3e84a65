import random

from pyspark.sql.functions import lit

from epiframe.llm.queries import URL_RULES, url_verdicts
from epiframe.llm.url_filter import apply_url_rules
from tests.llm.support import assert_matches_definition
from tests.support.comparison import rows

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_url_parsing_and_verdicts_match_expected_values(table):
    cases = {
        "HTTP://WWW.Example.COM/en/A?x=/1#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?q=http://x.net/es/": ("example.com", "", None, "allow"),
        "http://x.net:80/es/": ("x.net:80", "/es/", None, "allow"),
        "x://É.net/fr/\n": ("É.net", "/fr/\n", "net/fr/", "block"),
        "x.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = apply_url_rules(
        table(PAGES, *enumerate(cases)), table(RULES, *URL_RULES)
    )
    assert rows(verdicts_df) == [
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    ]


def test_nested_rules_across_key_ranges_match_brute_force_search(table):
    rng = random.Random(1)

    def generate_host_and_path(max_labels: int, max_segments: int) -> tuple[str, str]:
        labels = rng.choices(["a", "a-b", "ab", "é"], k=rng.randint(1, max_labels))
        return ".".join(labels), "".join(
            rng.choices(["/", "/x", "/x!", "/🙂"], k=rng.randint(0, max_segments))
        )

    rules = [
        (*generate_host_and_path(3, 2), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    pages = [generate_host_and_path(4, 3) for _ in range(1200)] + [
        ("a.ab", "/x/")
    ] * 600

    def get_expected_match(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "block")
        )

    pages_df = table(
        PAGES,
        *(
            (page_id, f"https://{host}{path}")
            for page_id, (host, path) in enumerate(pages)
        ),
    )
    verdicts_df = apply_url_rules(pages_df, table(RULES, *rules), default="block")
    assert rows(verdicts_df) == [
        (page_id, *page, *get_expected_match(*page))
        for page_id, page in enumerate(pages)
    ]


def test_handles_edge_case_pages_and_rules(table):
    long_path = "/" + "p" * 200_000
    pages_df = table(
        PAGES,
        (1, "x://a.org/"),
        (1, "x://a.org/"),
        (1, "x://org"),
        (None, f"x://a.org{long_path}"),
    )
    rules_df = table(
        RULES,
        ("A.org", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "", None),
    )
    assert rows(apply_url_rules(pages_df.withColumn("host", lit(1)), rules_df)) == [
        (1, "a.org", "/", "a.org", "block"),
        (1, "a.org", "/", "a.org", "block"),
        (1, "org", "", None, "allow"),
        (None, "a.org", long_path, "a.org", "block"),
    ]
    assert (
        rows(apply_url_rules(pages_df, table(RULES)), "rule", "verdict")
        == [(None, "allow")] * 4
    )
    assert apply_url_rules(table(PAGES), rules_df).collect() == []


def test_sample_page_verdicts_match_sql_definition(spark, sample_dir):
    assert_matches_definition(spark, url_verdicts, sample_dir, "pages")
