"""Tests for HTML main-text extraction. All sites and pages are synthetic."""

import json
import re
from collections import Counter, defaultdict
from itertools import count, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortgate.llm.html_extraction import (
    infer_templates,
    extract_main_text,
    build_token_vectors,
)
from cohortgate.llm.html_slots import Template, resolve_nesting
from cohortgate.llm.html_tokens import CLOSE, OPEN, tokenize
from tests.llm.corpora import documents, prose

SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "marked": (
        "<html><head><title>{title}</title><script>s='</p>'</script></head>"
        "<body class='has-sidebar'>"
        "<header><h1>The Site</h1></header><nav>{menu}</nav><main>"
        "<article><header><h1>{title}</h1></header>"
        "{body}<div class='ad-slot'>{advert}</div><form><label>Mail</label></form></article>"
        "<section id=comments>{comments}</section></main><aside>{teaser}</aside>"
        "<footer>End</footer>"
    ),
    "unmarked": (
        "<div class=qa>{menu}</div><div class=qb><div class=qc><h1>{title}</h1><div class=qd>{body}"
        "<p>Tell your friends about us.</p><div class=qe>{advert}</div></div></div>"
        "<div class=qf>{comments}</div><div class=qg>{teaser}</div></div><div class=qh>End</div>"
    ),
    "flat": "<body><div>{teaser}</div><h1>{title}</h1>{body}{comments}<p class=z>{advert}</p>",
    "renamed": (
        "<div class='page with-sidebar'><div class={name}a>{teaser}</div><div class={name}b>"
        "<h2>{title}</h2>{body}</div><div class={name}c>{menu}</div></div>"
    ),
    "table": "<table><tr><td class=l>{menu}<td class=m><h2>{title}</h2>{body}<td class=r>{teaser}",
}


def page(layout, page_id):
    rng = Random(page_id)
    title = prose(4, f"title{page_id}")
    blocks = [
        prose(rng.randint(3, 70), f"{page_id}/{n}") for n in range(rng.randint(1, 6))
    ]
    blocks += ["A line that many articles quote."] * (page_id % 2)
    comments = (
        f"<div class=qx><p class=qy>{prose(2, n)}</p>"
        f"<p class=qz>{prose(50, f'{page_id}-{n}')}</p></div>"
        for n in range(rng.randint(0, 8))
    )
    html = LAYOUTS[layout].format(
        title=title,
        name=title.replace(" ", ""),
        body="".join(f"<p>{block}</p>" for block in blocks),
        menu="".join(
            f"<a href=/{n}>{prose(1, page_id + n)}</a> "
            for n in range(rng.randint(3, 9))
        ),
        advert=prose(15, f"advert{page_id % 3}"),
        teaser=prose(2 if layout == "renamed" else 20, f"teaser{page_id}"),
        comments="".join(comments),
    )
    return (page_id, f"https://{layout}.example.org/{page_id}", html), "\n".join(
        [title, *blocks]
    )


def alone(html):
    return Template({}, frozenset(), {}).main_text(tokenize(html))


def test_inferred_templates_extract_only_article_text(spark):
    rows, texts = zip(
        *(page(layout, page_id) for layout in LAYOUTS for page_id in range(40))
    )
    pages = documents(spark, list(rows), SCHEMA)
    actual = extract_main_text(
        pages, infer_templates(pages.filter("page_id < 30"))
    ).collect()
    assert {row.url: row.text for row in actual} == {
        row[1]: text for row, text in zip(rows, texts)
    }


def test_preserves_lists_tables_and_quotes_in_articles(spark):
    block_formats = [
        "<p>{} <a href=x>{}</a>",
        "<h2>{}</h2><p>{}</p>",
        "<ul><li>{}<li>{}</ul>",
        "<table><tr><th>{}<tr><td>{}</table>",
        "<blockquote><p>{}</p></blockquote><pre>{}</pre>",
    ]
    rows, expected = [], {}
    for page_id in range(40):
        rng = Random(page_id)
        body = "".join(
            block_format.format(prose(30, rng.random()), prose(2, rng.random()))
            for block_format in [block_formats[0], *rng.choices(block_formats, k=4)]
        )
        html = LAYOUTS["unmarked"].format(
            title=page_id,
            body=body,
            menu="",
            advert="Buy",
            comments="",
            teaser=prose(9, page_id),
        )
        rows.append((page_id, "http://example.org", html))
        expected[page_id] = f"{page_id} {re.sub('<[^>]*>', ' ', body)}".split()
    actual = extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.page_id: row.text.split() for row in actual} == expected


# Typical articles that a naive heuristic would truncate. Each {} is filled with fresh text, and
# [[ ]] marks boilerplate.
ARTICLES = {
    "class of the article": "<{0} class='post category-social'><h2>{}</h2><p>{}</p><p>{}</p></{0}>",
    "sponsored article": "<{0} class='post sponsored'><h2>{}</h2><p>{}</p><p>{}</p></{0}>",
    "ids of sections": (
        "<{0}><h1>{}</h1><p>{}</p><p>{}</p><section id='informed-consent'><p>{}</p></section>"
        "<section id=sponsor><h2 id=comments>Remarks</h2><p>{}</p></section><p>{}</p></{0}>"
    ),
    "class of a span": (
        "<{0}><h1>{}</h1><p>{} <span class='hljs-comment'>{}</span></p>"
        "<p>{} <span class='token comment'>{}</span>[[<span class=ad>Buy</span>]]</p></{0}>"
    ),
    "code at the end": "<{0}><h1>{}</h1><p>{}</p><p>{}</p><div><pre>print(1)</pre></div></{0}>",
    "box at the end": "<{0}><h1>{}</h1><p>{}</p><p>{}</p><div class=notice><p>{}</p></div></{0}>",
    "list of links": (
        "<{0}><h1>{}</h1><p>{}</p><ul><li><a href=/a>{}</a><li><a href=/b>The manual</a></ul>"
        "<p>{}</p><ol><li><a href=/c>{}</a><li><a href=/d>{}</a></ol></{0}>"
    ),
    "same subheadings": (
        "<{0}><h1>{}</h1><h2>Ingredients</h2><p>{}</p><div><h2>Method</h2></div>"
        "<table><tr><td>Time<td>{}</table>[[<div class=q>Sign up now for our weekly letter</div>]]"
        "<p>{}</p></{0}>"
    ),
    "only the site has an h1": (
        "[[<header><h1>The Site</h1><p>All the news</p></header>]]"
        "<{0}><h2>{}</h2><p>{}</p><p>{}</p></{0}>"
    ),
    "sections with the same titles": (
        "<{0}><h1>{}</h1><section><h2>Ingredients</h2><p>{}</p></section>"
        "<section><h2>Method</h2><p>{}</p></section></{0}>"
    ),
    "sections that are boxes": (
        "<{0}><h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>"
        "<div class=s><h2>{}</h2><p>{}</p></div><div class=s><h2>{}</h2><p>{}</p></div></{0}>"
    ),
    "title in a box of its own": (
        "<{0} class=post><div class=t><h2>{}</h2></div><div class=b><p>{}</p><p>{}</p></div></{0}>"
    ),
    "a wrapper named like furniture": (
        "<{0} class='content sidebar'><h2>{}</h2><p>{}</p><p>{}</p><p>{}</p></{0}>"
        "[[<div class=t><p>{}</p></div>]]"
    ),
    "furniture within": (
        "<{0}><h1>{}</h1>[[<div class=share><a href=/s>Share</a></div>]]<p>{}</p><p>{}</p>"
        "[[<div class='related-posts'><p>{}</p></div><div id=comments><p>{}</p></div>]]"
        "[[<section class=our-comments><div><h4>{}</h4><p>{}</div><div><h4>{}</h4><p>{}</div>]]"
        "</{0}>"
    ),
}


def test_extracts_complete_articles_on_small_and_large_hosts(spark):
    rows, expected, seeds = [], {}, count()
    for host, (name, tag, n_pages) in enumerate(
        product(ARTICLES, ("article", "div"), (3, 20))
    ):
        for page_id in range(n_pages):
            layout = ARTICLES[name].replace("{0}", tag)
            annotated = re.sub("{}", lambda _: prose(20, next(seeds)), layout)
            html = f"<nav><a href=/>Home</a></nav>{re.sub(r'[][]', '', annotated)}<footer>End</footer>"
            rows.append(
                (page_id, f"http://{host}.example.org/{name}/{tag}/{page_id}", html)
            )
            blocks = re.split(
                "<[^>]*>", re.sub(r"\[\[.*?]]|</?(span|a)\b[^>]*>", "", annotated)
            )
            expected[rows[-1][1]] = "\n".join(filter(None, map(str.strip, blocks)))
    actual = extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.url for row in actual if row.text != expected[row.url]} == set()


def reference_equivalence_classes(pages):
    """Group frequent tokens by occurrence vector and return the groups that contain markup."""
    page_counts = [
        Counter(token.key for token in tokens if token.kind != CLOSE)
        for tokens in pages
    ]
    markup = {token.key for tokens in pages for token in tokens if token.kind == OPEN}
    groups = defaultdict(set)
    for key in set().union(*page_counts):
        n_pages = sum(key in counts for counts in page_counts)
        if n_pages >= max(len(pages) / 4, 2 if key in markup else 4):
            groups[tuple(counts[key] for counts in page_counts)].add(key)
    return [keys for keys in groups.values() if keys & markup]


@pytest.mark.parametrize("layout", ["marked", "unmarked"])
def test_inferred_templates_match_full_occurrence_vector_reference(spark, layout):
    rows = [page(layout, page_id)[0] for page_id in range(24)]
    pages = [tokenize(html) for _, _, html in rows]
    classes = {min(keys): keys for keys in reference_equivalence_classes(pages)}
    class_by_key = {key: name for name, keys in classes.items() for key in keys}
    nestings = [resolve_nesting(tokens, class_by_key) for tokens in pages]
    valid_classes = set()
    for name, keys in classes.items():
        nesting_counts = Counter(
            (*n.orders[name], n.parents[name]) for n in nestings if name in n.orders
        )
        n_pages = sum(any(token.key in keys for token in tokens) for tokens in pages)
        if max(nesting_counts.values(), default=0) >= 0.9 * n_pages:
            valid_classes.add(frozenset(keys))
    [template] = infer_templates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {
        frozenset(entry["tokens"]) for entry in json.loads(template.classes)
    } == valid_classes


def test_digests_map_one_to_one_to_occurrence_vectors(spark):
    rows = [page("unmarked", page_id)[0] for page_id in range(12)]
    page_counts = [
        Counter(token.key for token in tokenize(row[2]) if token.kind != CLOSE)
        for row in rows
    ]
    actual = build_token_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    pairs = {
        (row.vector, tuple(counts[row.token] for counts in page_counts))
        for row in actual
    }
    assert len(pairs) == len(dict(pairs)) == len({vector for _, vector in pairs})


def test_unordered_or_interleaved_classes_are_invalid():
    tokens = tokenize(
        "<p class=a></p><p class=b></p><p class=c></p><p class=d></p>"
        "<h1></h1><h2></h2><h2></h2><h1>"
    )
    _, a, b, c, d, h1, h2, _, _ = (token.key for token in tokens if token.kind == OPEN)
    assert set(
        resolve_nesting(tokens, {a: 1, c: 1, b: 2, d: 2, h1: 3, h2: 3}).orders
    ) == {1}
    assert resolve_nesting(tokens, {a: 1, d: 1, b: 2, c: 2}).parents == {
        1: None,
        2: (1, 2),
    }


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "just  text\n&amp; no &lt;tags&gt; &#x1F600;&nbsp;&eacute;",
            "just text & no <tags> 😀 é",
        ),
        (
            "<p>in<b>line</b> <a href='a>b'>link</a><br>next<p>1 < 2</div></i>",
            "inline link\nnext\n1 < 2",
        ),
        (
            "<ul><li>one<li>two</ul><!-- <p>no --><style>p{}</style><p hidden>no<script>x",
            "one\ntwo",
        ),
        (
            "<article><p>kept<button>Like</button> too<footer>no</footer></article>after",
            "kept too",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";", "�"),
        ("<nav>only a menu</nav>", ""),
        ("<div class=ad>Buy this</div><article><h1></h1></article>", ""),
        (page("marked", 3)[0][2], page("marked", 3)[1]),
    ],
    ids=range(9),
)
def test_extracts_text_without_template(html, text):
    assert alone(html) == text


TAG_SOUP_TOKENS = [
    f"<{slash}{name}>"
    for name in "p div li h1 td tr article nav a script".split()
    for slash in ("", "/")
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*TAG_SOUP_TOKENS, "word", " other ", "<", "<!--", "&"])
    ).map("".join)
)
def test_arbitrary_markup_yields_non_empty_whitespace_normalised_lines(html):
    assert all(
        line and line == " ".join(line.split()) for line in alone(html).splitlines()
    )


def test_handles_edge_case_pages_and_hosts_with_duplicate_pages(spark):
    (_, _, html), text = page("marked", 1)
    long_text = prose(50_000, "long")
    cases = [((1, None, html), text), ((2, "no url", None), ""), ((None, None, ""), "")]
    cases += [((3, "http://long.example.org", f"<p>{long_text}"), long_text)]
    cases += [
        ((i // 2, "http://copies.example.org/", html), text) for i in range(10, 22)
    ]
    actual = extract_main_text(
        documents(spark, [row for row, _ in cases], SCHEMA)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row[:2], text) for row, text in cases
    )
    assert extract_main_text(documents(spark, [], SCHEMA)).collect() == []
