"""All sites and pages in these tests are fictional."""

from feedlake.llm.url_filter import apply_url_rules, build_rule_table
from feedlake.sources.datasets import create_inline_table
from tests.builders import assert_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns

RULES = [
    ("allow", "test", "/open/"),
    ("block", "bad.test", "/"),
    ("block", "bad.test", "/"),
    ("allow", "bad.test", "/fine"),
    ("block", "Tie.test", "/a"),
    ("allow", "tie.test", "/a"),
    ("block", "site.example", "/dir/no"),
    ("block", None, "/"),
    ("maybe", "test", "/open/1"),
]


def create_pages_df(spark, rows):
    columns = {"page_id": "BIGINT", "url": "STRING", "html": "STRING"}
    return with_conflicting_columns(create_inline_table(spark, rows, columns))


def make_canonical_link(target):
    return f'<link rel="canonical" href="{target}">'


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("HTTP://WWW.Bad.test/X?q=/y#z", "www.bad.test", "/X", "bad.test/", "block"),
        ("http://bad.test/fine-too", "bad.test", "/fine-too", "bad.test/fine", "allow"),
        ("http://bad.test/open/1", "bad.test", "/open/1", "test/open/", "allow"),
        ("http://bad.test/Fine", "bad.test", "/Fine", "bad.test/", "block"),
        ("http://notbad.test/", "notbad.test", "/", None, "allow"),
        ("http://É.test:80?u=http://bad.test/", "É.test:80", "", None, "allow"),
        ("x://tie.test/a#b", "tie.test", "/a", "tie.test/a", "allow"),
        ("file:///open/", "", "/open/", None, "allow"),
        ("bad.test/page", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = create_pages_df(spark, [(None, url, None) for url, *_ in cases])
    result_df = apply_url_rules(pages_df, build_rule_table(spark, RULES))
    assert_rows(result_df, [(None, *expected, None) for _, *expected in cases])


def test_extracts_and_resolves_canonical_and_refresh_links(spark):
    blocked = [
        make_canonical_link("https://bad.test/#top"),
        make_canonical_link("//BAD.test/x"),
        make_canonical_link("/dir/no"),
        make_canonical_link("../no?a=1&amp;b=2"),
        make_canonical_link(" ./../../../dir/no "),
        "<LINK\nHREF='http://bad.test/1' REL='nofollow Canonical'/>",
        "<link rel=canonical href=http://bad.test/2>",
        """<meta content="0; URL='http://bad.test/3'" http-equiv="Refresh">""",
        "<p>filler</p>" * 100_000 + make_canonical_link("http://bad.test/4"),
    ]
    allowed = [
        "",
        make_canonical_link("no"),
        make_canonical_link("#top"),
        make_canonical_link("mailto:someone@bad.test"),
        f"<!-- {make_canonical_link('http://bad.test/')} -->",
        f"<script>write('{make_canonical_link('http://bad.test/')}')</script>",
        '<link rel="stylesheet" href="http://bad.test/canonical.css">',
        '<meta http-equiv="refresh" content="30">',
    ]
    rows = [
        (n, f"http://site.example/dir/{n}/", html)
        for n, html in enumerate(blocked + allowed)
    ]
    result_df = apply_url_rules(
        create_pages_df(spark, rows), build_rule_table(spark, RULES)
    )
    verdicts = [
        verdict for _, verdict in sorted(collect_rows(result_df, "page_id", "verdict"))
    ]
    assert verdicts == ["block"] * len(blocked) + ["allow"] * len(allowed)


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, as_on_a_cluster):
    hops = [f"http://hop.example/{i}" for i in range(12)]
    redirect_rows = [
        *zip(hops, [*hops[1:], hops[5]]),
        (hops[-1], "http://bad.test/"),
        (None, None),
    ]
    redirects_df = create_inline_table(
        spark, redirect_rows, {"url": "STRING", "target": "STRING"}
    )
    mirrors = [
        (n, f"http://mirror.example/{n}", make_canonical_link(hops[0]))
        for n in range(60)
    ]
    other_pages = [
        (100, "https://hop.example/3#part", None),
        (101, "http://a.test/open/", make_canonical_link(hops[0])),
        (102, "http://b.example/", make_canonical_link("http://a.test/open/")),
        (103, "http://hop.example/3?other", make_canonical_link("http://c.example/")),
    ]
    result_df = apply_url_rules(
        create_pages_df(spark, mirrors + other_pages),
        build_rule_table(spark, RULES),
        redirects_df,
    )
    assert_rows(
        result_df.select("page_id", "verdict", "blocked_via"),
        [
            *((page_id, "block", "bad.test/") for page_id in [*range(60), 100, 102]),
            (101, "allow", None),
            (103, "allow", None),
        ],
    )
