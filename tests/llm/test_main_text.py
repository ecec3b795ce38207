"""Test HTML parsing, the CRF against brute force, and main text extraction on synthetic pages."""

import html
import re
from itertools import compress, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm.block_features import PageOutline
from linkloom.llm.corpus import read_table
from linkloom.llm.crf import ChainLoss, ChainModel
from linkloom.llm.html_blocks import LOOSE_TEXT, parse_page
from linkloom.llm.main_text import label_pages, train_extractor
from linkloom.llm.queries import page_main_texts
from tests.llm.support import read_table_rows

PAGES_SCHEMA = "page_id BIGINT, html STRING"


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a<b>b</b> c<br>d<p>e<br> <br>f", ["ab c d", "e", "f"]),
        ("<div>a<p> b\n\tc&nbsp;</p>d</div>", ["a", "b c", "d"]),
        ("&lt;p&gt; &amp;amp; &#233;&#xE9; 1 < 2", ["<p> &amp; éé 1 < 2"]),
        (
            '<title>t</title><SCRIPT>x="</p>"</Script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            '<p title="a>b" hidden>x<p style="display: none">y</p><p class=hidden>z',
            ["z"],
        ),
        (
            "<b><p>a</b>b</p></span></div>c<svg/>d<button>e</button><!-- open",
            ["ab", "cd"],
        ),
        ("<![if x]>a<![endif]><?pi?>&#" + "9" * 5_000 + ";<a href='", ["a�"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_text_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


def test_wraps_loose_text_in_its_own_element():
    page = parse_page("<div>a<p>b<br><br>c</p>d</div><ul><li>e<li>f</ul>")
    tags = [block.element.tag for block in page.blocks]
    assert tags == [LOOSE_TEXT, "p", "p", LOOSE_TEXT, "li", "li"]


TAGS = "<p> </p> <h1> </h2> <li> <td> <tr> <nav> </nav> <article> <a> </a> <svg> <script> <!-- < x."


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TAGS.split()), max_size=25).map("".join))
def test_page_outline_handles_malformed_html(markup):
    page = parse_page(markup)
    outline = PageOutline(page)
    assert len(outline.features()) == len(outline.steps()) == len(page.blocks)
    assert len(outline.marked_labels() or page.blocks) == len(page.blocks)


def sequence_score(labels, chain, model):
    emission_score = sum(
        model.weights[name]
        for item in compress(chain["features"], labels)
        for name in item
    )
    steps = zip(chain["steps"][1:], pairwise(labels))
    return emission_score + sum(
        model.transitions[step][prev][curr] for step, (prev, curr) in steps
    )


def test_crf_likelihood_gradient_and_decoding_match_brute_force():
    chains = [
        {
            "features": [["a"], ["a", "b"], ["c"], []],
            "steps": [0, 1, 0, 1],
            "labels": [0, 1, 1, 0],
        },
        {"features": [["c"]], "steps": [0], "labels": [1]},
    ]
    loss = ChainLoss(pa.Table.from_pylist(chains), step_kinds=2, ridge=0)
    for parameters in np.random.default_rng(0).normal(size=(20, loss.size)):
        weights, transitions = loss.unpack(parameters)
        model = ChainModel(
            dict(zip(loss.names, weights.tolist())), transitions.tolist()
        )
        expected = 0
        for chain in chains:
            label_sequences = product((0, 1), repeat=len(chain["steps"]))
            scores = {
                labels: sequence_score(labels, chain, model)
                for labels in label_sequences
            }
            decoded = model.decode(chain["features"], chain["steps"])
            assert scores[tuple(decoded)] == pytest.approx(max(scores.values()))
            expected += (
                np.logaddexp.reduce(list(scores.values()))
                - scores[tuple(chain["labels"])]
            )
        value, gradient = loss(parameters)
        numerical_gradient = [
            (loss(parameters + 1e-6 * axis)[0] - value) / 1e-6
            for axis in np.eye(loss.size)
        ]
        assert value == pytest.approx(expected) and gradient == pytest.approx(
            numerical_gradient, abs=1e-4
        )


@pytest.fixture(scope="module")
def model(spark, small_archive):
    return train_extractor(label_pages(read_table(spark, small_archive, "pages")))


LINKS = "".join(f'<li><a href="/{n}">Page {n}</a></li>' for n in range(5))

# Handwritten layouts, independent of the training code. `{0}` is the headline and `{1}` the
# paragraphs; `{broken}` separates them with line breaks only and `{boxed}` wraps each in containers.
LAYOUTS = [
    '<header><h1><a href="/">Site</a></h1><nav><ul>{links}</ul></nav></header>'
    '<div id="cookie-banner"><p>{other}</p><button>OK</button></div><main><article><header>'
    '<h1>{0}</h1></header>{1}<section id="comments"><h2>3 comments</h2><article><p>{other}</p>'
    "</article></section></article><aside><h3>About</h3><p>{other}</p></aside></main>"
    "<footer><p>{other}</p></footer>",
    '<body class="has-sidebar"><div class="content-sidebar-wrap"><div class="topMenu"><ul>{links}'
    '</ul></div><div class="post"><h1 class="entry-title">{0}</h1><div class="entry-content">{1}'
    '<div class="ad-slot">{other}</div></div></div><div class="comment-list"><p>{other}</p></div>'
    '<div class="sidebar"><p>{other}</p></div></div><form><p>{other}</p><input></form></body>',
    "<div><ul>{links}</ul></div><div><div><h1>{0}</h1>{1}</div><div><h3>Replies</h3><div>"
    "<div>jo</div><p>{other}</p></div><div><div>al</div><p>{other}</p></div></div></div>"
    "<div>&copy; Example</div>",
    "<table><tr><td><ul>{links}</ul></td><td><h1>{0}</h1>{1}</td><td><p>{other}</p></td></tr>"
    "<tr><td>&copy; Example</td></tr></table>",
    "<div><ul>{links}</ul></div><div><h1>{0}</h1>{broken}</div><div>&copy; Example</div>",
    "<header><ul>{links}</ul></header><main><h1>{0}</h1>{boxed}</main><footer>{other}</footer>",
    '<nav><ul>{links}</ul></nav><div class="hero"><h1>{0}</h1></div><div class="row">'
    '<div class="wide">{1}</div><div class="narrow"><h3>More</h3><ul>{links}</ul></div></div>',
    "<div><ul>{links}</ul></div><div><h1>{0}</h1>{1}<h3>2 Comments</h3><div><p>{other}</p></div>"
    "<p>{other}</p></div>",
    "<TABLE><TR><TD><UL>{links}</UL><TD><FONT size=2><H2>{0}</H2>{1}</FONT></TABLE>"
    "<CENTER>&copy; Example</CENTER>",
    '<div id="siteHeader">{other}</div><div id="mainContent"><h1>{0}</h1>{1}<div class="adBox">'
    '<p>{other}</p></div><p class="newsletterSignup">{other}</p></div>',
    '<article><h1>{0}</h1><div class="article-body has-ads paywall">{1}</div></article>'
    "<aside><p>{other}</p></aside>",
    '<div id="header"><h1>Site</h1></div><div class="post"><h3>{0}</h3>{1}</div>'
    '<div id="sidebar"><p>{other}</p></div>',
]


def test_extracts_article_text_from_every_page(spark, medium_archive):
    rows = {
        row.page_id: row for row in page_main_texts(spark, medium_archive).collect()
    }
    for page in read_table_rows(medium_archive, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<.*?>", " ", block) for block in re.split("</?p>|</?h1>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert rows[page["page_id"]][1:] == (page["url"], text, len(text))
